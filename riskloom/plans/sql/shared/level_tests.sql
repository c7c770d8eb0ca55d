-- The two-proportion statistic of each level.
-- uses: field_values
SELECT field, level, 'z' AS method, 2 AS n_levels,
    a / n AS reference_share, b / m AS current_share, (a + b) / (n + m) AS q,
    coalesce((b / m - a / n) / nullif(sqrt(q * (1 - q) * (1 / n + 1 / m)), 0), 0) AS statistic
FROM (
    SELECT field, level,
        count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'current') AS b,
        sum(a) OVER (PARTITION BY field) AS n, sum(b) OVER (PARTITION BY field) AS m
    FROM field_values
    WHERE NOT is_numeric AND NOT is_derived
    GROUP BY field, level
)
WHERE n > 0 AND m > 0
