-- uses: scored_arrivals
SELECT branch_id, 'high_risk' AS example, app_id, probability FROM scored_arrivals
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY probability DESC, app_id) = 1
UNION ALL
SELECT branch_id, 'low_risk', app_id, probability FROM scored_arrivals
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY probability, app_id) = 1
