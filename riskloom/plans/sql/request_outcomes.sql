-- uses: request_statuses
SELECT received_at::DATE AS day, endpoint,
    count(*) AS n_requests,
    sum(n_attempts - 1)::BIGINT AS n_retries,
    count(*) FILTER (status = 200) AS n_accepted,
    count(*) FILTER (status = 422) AS n_invalid,
    count(*) FILTER (status = 400) AS n_too_large,
    coalesce(sum(total), 0)::BIGINT AS n_applicants
FROM request_statuses
JOIN (SELECT request_id, count(*) AS n_attempts FROM score_requests GROUP BY ALL) USING (request_id)
GROUP BY ALL
