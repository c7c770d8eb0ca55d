-- uses: chi_square_tests AS tests, p_values
SELECT field, n_levels, n_new, statistic, p_value, p_value < 0.05 AS drifted FROM p_values
