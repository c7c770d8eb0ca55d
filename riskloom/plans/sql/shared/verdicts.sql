-- Method, score and verdict for each group and field of the "samples".
-- uses: suitable_tests AS tests, p_values
SELECT grp, field, method,
    CASE method WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
        ELSE p_value END AS score,
    CASE WHEN n_reference > 1000 THEN score >= 0.1 ELSE score < 0.05 END AS drifted
FROM p_values
