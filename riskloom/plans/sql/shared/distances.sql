-- Two-sample statistics per group and field of the "samples" that have values on both sides.
WITH counts AS (
    SELECT grp, field, value, level,
        count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'current') AS b
    FROM samples GROUP BY ALL
), shares AS (
    SELECT *, sum(a) OVER whole AS n, sum(b) OVER whole AS m, a / n AS p, b / m AS q,
        (a + b) / (n + m) AS pooled,
        abs(sum(a) OVER upwards / n - sum(b) OVER upwards / m) AS gap,
        lead(value) OVER upwards - value AS width
    FROM counts
    WINDOW whole AS (PARTITION BY grp, field), upwards AS (PARTITION BY grp, field ORDER BY value)
), spreads AS (
    SELECT grp, field, greatest(stddev_pop(value), 0.001) AS deviation
    FROM samples WHERE side = 'reference' GROUP BY ALL
)
SELECT grp, field,
    sum(a)::BIGINT AS n_reference,
    sum(b)::BIGINT AS n_current,
    count(*) AS n_levels,
    count(*) FILTER (a = 0) AS n_new,
    count(value) > 0 AS is_numeric,
    count(value) > 5 AS is_continuous,
    max(gap) AS ks,
    coalesce(sum(gap * width / deviation), 0) AS wasserstein,
    sqrt(greatest(0, sum(
        CASE WHEN a > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
        + CASE WHEN b > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2)) AS jensen_shannon,
    CASE WHEN n_new = 0 THEN sum(pow(b - p * m, 2) / (p * m)) END AS chi_square,
    coalesce(max(abs(q - p) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)), 0)), 0) AS z
FROM shares JOIN spreads USING (grp, field)
WHERE n > 0 AND m > 0
GROUP BY grp, field
