-- The verdicts on the "samples" by distance alone.
-- uses: distances
SELECT grp, field, n_current,
    CASE WHEN is_continuous THEN 'wasserstein' ELSE 'jensen_shannon' END AS method,
    CASE WHEN is_continuous THEN wasserstein ELSE jensen_shannon END AS score,
    score >= 0.1 AS drifted
FROM distances
