-- uses: score_samples AS samples, distances
SELECT grp AS month, months.n_current, mean_probability, declined_share, wasserstein AS score,
    wasserstein >= 0.1 AS drifted
FROM (
    SELECT grp, count(*) AS n_current, avg(value) AS mean_probability,
        avg((value >= 0.5)::INT) AS declined_share
    FROM samples WHERE side = 'current' GROUP BY grp
) months
LEFT JOIN distances USING (grp)
