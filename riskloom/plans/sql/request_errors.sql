-- uses: request_lists, request_entries, request_values
WITH faults AS (
    SELECT request_id, -1 AS position, 'body' AS field, 'malformed' AS error
    FROM request_lists WHERE entries IS NULL
    UNION ALL
    SELECT request_id, position, 'applicant', 'type'
    FROM request_entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_id, position, field, error FROM request_values WHERE error IS NOT NULL
)
SELECT * FROM faults
UNION ALL
SELECT request_id, -1, 'body', 'too_many'
FROM request_lists
WHERE len(entries) > 500 AND request_id NOT IN (SELECT request_id FROM faults)
