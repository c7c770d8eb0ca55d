-- One row per entry of a request.
-- uses: request_lists
SELECT request_id, received_at, generate_subscripts(entries, 1)::INT - 1 AS position,
    unnest(entries) AS entry
FROM request_lists
