-- Each request with the status of its answer.
-- uses: request_lists, request_errors
SELECT request_id, received_at, endpoint,
    CASE WHEN error IS NULL THEN 200 WHEN error = 'too_many' THEN 400 ELSE 422 END AS status,
    CASE WHEN error IS NULL THEN len(entries) END::INT AS total
FROM request_lists
LEFT JOIN (SELECT request_id, min(error) AS error FROM request_errors GROUP BY ALL)
    USING (request_id)
