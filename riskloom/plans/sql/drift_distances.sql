-- uses: whole_samples AS samples, distances
SELECT field, n_reference, n_current, n_levels, CASE WHEN is_numeric THEN ks END AS ks,
    CASE WHEN is_numeric THEN wasserstein END AS wasserstein, jensen_shannon
FROM distances
WHERE field NOT IN ('credit_per_month', 'age_group', 'target')
