-- uses: request_statuses, scored_requests
SELECT request_id, status, total,
    CASE WHEN status = 200 THEN coalesce(answers, []) END AS predictions
FROM request_statuses
LEFT JOIN (
    SELECT request_id,
        list(struct_pack(risk_label, probability_bad, risk_score) ORDER BY position) AS answers
    FROM scored_requests GROUP BY request_id
) USING (request_id)
WHERE endpoint = '/predict/batch'
