-- uses: request_statuses, scored_requests
SELECT request_id, status, risk_label, probability_bad, risk_score
FROM request_statuses LEFT JOIN scored_requests USING (request_id)
WHERE endpoint = '/predict'
