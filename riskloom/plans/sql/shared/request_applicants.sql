-- The applicants of accepted requests with their derived fields.
-- uses: parse_requests
SELECT *, request_id || '/' || position AS row_id, credit_amount / duration AS credit_per_month,
    CASE WHEN age <= 25 THEN 'young' WHEN age <= 35 THEN 'adult' WHEN age <= 50 THEN 'middle'
        ELSE 'senior' END AS age_group
FROM parse_requests
