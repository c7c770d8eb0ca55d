-- uses: whole_samples AS samples, verdicts
SELECT *, drift_share >= 0.5 AS dataset_drift, drift_share > 0.3 AS alert
FROM (
    SELECT field, method, score, coalesce(v.drifted, false) AS drifted,
        count(*) FILTER (v.drifted) OVER () / 21 AS drift_share
    FROM (SELECT field FROM cells WHERE NOT is_derived UNION SELECT 'target')
    LEFT JOIN verdicts v USING (field)
)
