-- uses: scored_arrivals
SELECT app_id, CASE WHEN probability IS NULL THEN 'quarantined' ELSE 'scored' END AS status,
    risk_label, probability_bad, risk_score
FROM (SELECT DISTINCT app_id FROM arrivals) LEFT JOIN scored_arrivals USING (app_id)
