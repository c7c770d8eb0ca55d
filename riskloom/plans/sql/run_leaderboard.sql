-- uses: run_sheets
SELECT * EXCLUDE (started_at, ended_at),
    CASE WHEN status = 'FINISHED' AND roc_auc IS NOT NULL THEN rank() OVER (
        PARTITION BY experiment_id, status ORDER BY roc_auc DESC NULLS LAST) END::INT AS rank
FROM run_sheets
WHERE run_name != 'trial'
