-- The Kolmogorov-Smirnov statistic of each numeric feature.
-- uses: whole_samples AS samples, distances
SELECT *, 'ks' AS method,
    ks * sqrt(n_reference * n_current / (n_reference + n_current)) AS statistic
FROM distances
WHERE is_numeric AND field != 'target'
