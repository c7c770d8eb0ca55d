SELECT model_name, version, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT run_name,
    ((SELECT coalesce(max(version), 0) FROM model_versions WHERE model_name = run_name)
        + row_number() OVER (PARTITION BY run_name ORDER BY ended_at NULLS LAST, run_id))::INT,
    run_id, true
FROM runs
WHERE status = 'FINISHED' AND run_name IN ('logistic', 'boosted', 'boosted_tuned')
    AND run_id NOT IN (SELECT run_id FROM model_versions)
