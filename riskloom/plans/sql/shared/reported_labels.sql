-- Each application's latest report with a verdict.
SELECT app_id, outcome - 1 AS target, outcome_id, reported_at
FROM outcomes
WHERE outcome IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY reported_at DESC, outcome_id DESC) = 1
