-- Every run with its tracked parameters and metrics as columns.
-- uses: last_params, standing_values
SELECT * EXCLUDE (params)
FROM runs
LEFT JOIN (
    PIVOT last_params ON key IN ('learning_rate', 'n_estimators', 'max_depth', 'scale_pos_weight')
    USING min(value) GROUP BY run_id
) USING (run_id)
LEFT JOIN (
    PIVOT (SELECT * FROM standing_values WHERE step = 0)
    ON metric IN ('roc_auc', 'f1', 'precision', 'recall', 'log_loss')
    USING min(value) GROUP BY run_id
) USING (run_id)
