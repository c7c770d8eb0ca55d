-- uses: field_values
WITH chosen AS (
    SELECT field, target, value,
        CASE WHEN min(value) OVER own = max(value) OVER own THEN 0.5 ELSE 0 END AS padding,
        min(value) OVER own - padding AS lo, max(value) OVER own + padding AS hi
    FROM field_values
    WHERE side = 'reference' AND target IN (0, 1) AND field IN ('credit_amount', 'age')
    WINDOW own AS (PARTITION BY field, target)
)
SELECT field, target, bin::INT AS bin,
    lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(30)) AS bin FROM (SELECT DISTINCT field, target, lo, hi FROM chosen))
LEFT JOIN (
    SELECT field, target, least(floor(30 * (value - lo) / (hi - lo)), 29) AS bin, count(*) AS n
    FROM chosen GROUP BY ALL
) USING (field, target, bin)
