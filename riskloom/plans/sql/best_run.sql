-- uses: run_sheets
SELECT experiment_id, run_id, run_name, roc_auc,
    lead(run_id) OVER ranked AS runner_up_id, lead(roc_auc) OVER ranked AS runner_up_auc
FROM run_sheets
WHERE status = 'FINISHED' AND run_name IN ('logistic', 'boosted', 'boosted_tuned')
    AND roc_auc IS NOT NULL
WINDOW ranked AS (PARTITION BY experiment_id ORDER BY roc_auc DESC, run_name != 'logistic', run_id)
QUALIFY row_number() OVER ranked = 1
