-- uses: standing_values
SELECT model_name, version, model_id, run_id, registered_at, len(inputs)::INT AS n_inputs,
    (SELECT count(*) FROM model_trees t WHERE t.model_id = v.model_id)::INT AS n_trees,
    (SELECT value FROM standing_values s
        WHERE s.run_id = v.run_id AND metric = 'roc_auc' AND step = 0) AS roc_auc,
    0.5::DOUBLE AS threshold
FROM model_versions v
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1
