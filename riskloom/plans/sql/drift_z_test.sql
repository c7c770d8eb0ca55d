-- uses: level_tests AS tests, p_values
SELECT field, level, reference_share, current_share, statistic AS z, p_value,
    p_value < 0.05 AS drifted
FROM p_values
