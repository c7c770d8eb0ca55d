-- uses: field_values
WITH figures AS (
    SELECT side, field, count(*) AS n, corr(value, target) AS plain, corr(x, y) AS ranked,
        min(value) < max(value) AND min(target) < max(target) AS varies
    FROM (
        SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
            (rank() OVER by_target + count(*) OVER by_target) / 2 AS y
        FROM field_values
        WHERE is_numeric AND target IN (0, 1)
        WINDOW by_value AS (PARTITION BY side, field ORDER BY value),
            by_target AS (PARTITION BY side, field ORDER BY target)
    )
    GROUP BY ALL
)
SELECT side, field, coalesce(n, 0) AS n_values,
    CASE WHEN varies THEN plain END AS pearson, CASE WHEN varies THEN ranked END AS spearman
FROM (SELECT DISTINCT side, field FROM cells WHERE is_numeric) LEFT JOIN figures USING (side, field)
