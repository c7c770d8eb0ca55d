-- The last entry of each key in a run's parameters.
SELECT run_id, key, value
FROM (
    SELECT run_id, generate_subscripts(params, 1) AS place, unnest(params, recursive := true)
    FROM runs
)
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY place DESC) = 1
