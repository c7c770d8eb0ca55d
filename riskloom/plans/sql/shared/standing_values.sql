-- The finite value logged last for each run, metric and step; at equal times the greatest.
SELECT run_id, metric, step, value
FROM run_metrics
WHERE isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric, step ORDER BY logged_at DESC, value DESC) = 1
