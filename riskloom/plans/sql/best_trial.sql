-- uses: run_sheets, standing_values
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_trials, run_id, mean_auc,
    learning_rate, n_estimators, max_depth
FROM run_sheets
JOIN (
    SELECT run_id, sum(value ORDER BY value) / 5 AS mean_auc
    FROM standing_values
    WHERE metric = 'cv_auc' AND step BETWEEN 0 AND 4
    GROUP BY run_id HAVING count(*) = 5
) USING (run_id)
WHERE status = 'FINISHED' AND run_name = 'trial'
QUALIFY row_number() OVER (
    PARTITION BY experiment_id ORDER BY round(mean_auc, 14) DESC, started_at, run_id) = 1
