-- The test that suits each group and field of the "samples".
-- uses: distances
SELECT *,
    CASE WHEN n_reference > 1000 AND is_continuous THEN 'wasserstein'
        WHEN n_reference > 1000 THEN 'jensen_shannon'
        WHEN is_continuous THEN 'ks' WHEN n_levels > 2 THEN 'chi_square' ELSE 'z' END AS method,
    CASE method WHEN 'ks' THEN ks * sqrt(n_reference * n_current / (n_reference + n_current))
        WHEN 'chi_square' THEN chi_square WHEN 'z' THEN z END AS statistic
FROM distances
