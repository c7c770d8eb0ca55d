-- Each request once, with its list of entries; null if the body is malformed.
SELECT request_id, received_at, endpoint,
    CASE WHEN json_type(document) != 'OBJECT' THEN NULL
        WHEN endpoint = '/predict' AND document IS NOT NULL THEN [document]
        WHEN json_type(document, '$.applicants') = 'ARRAY'
            THEN json_extract(document, '$.applicants[*]') END AS entries
FROM (
    SELECT DISTINCT request_id, received_at, endpoint, try_cast(body AS JSON) AS document
    FROM score_requests
    WHERE endpoint IN ('/predict', '/predict/batch')
)
