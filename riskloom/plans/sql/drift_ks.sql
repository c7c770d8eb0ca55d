-- uses: ks_tests AS tests, p_values
SELECT field, n_reference, n_current, ks AS statistic, p_value, p_value < 0.05 AS drifted
FROM p_values
