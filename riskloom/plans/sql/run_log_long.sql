-- uses: last_params, standing_values
SELECT run_id, 'param' AS kind, key AS name, 0 AS step, value AS text_value,
    NULL::DOUBLE AS number_value
FROM last_params
UNION ALL
SELECT run_id, 'metric', metric, step, NULL, value FROM standing_values JOIN runs USING (run_id)
