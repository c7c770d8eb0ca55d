-- uses: applicants
WITH baseline AS (
    SELECT target FROM applications WHERE target IN (0, 1)
), rates AS (
    SELECT month, count(*) AS m, avg(target) AS b,
        (SELECT count(*) FROM baseline) AS n, (SELECT avg(target) FROM baseline) AS a
    FROM applicants
    WHERE side = 'current' AND target IS NOT NULL
    GROUP BY month
)
SELECT month, m AS n_current, a AS reference_rate, b AS current_rate,
    coalesce((b - a) / nullif(sqrt(q * (1 - q) * (1 / n + 1 / m)), 0), 0) AS z,
    sqrt(greatest(0, list_sum([s[1] * ln(2 * s[1] / (s[1] + s[2]))
        FOR s IN list_filter([[a, b], [b, a], [1 - a, 1 - b], [1 - b, 1 - a]], lambda s: s[1] > 0)
    ]) / 2)) AS distance,
    CASE WHEN n > 1000 THEN distance >= 0.1 ELSE abs(z) > 1.959964 END AS drifted
FROM (SELECT *, (a * n + b * m) / (n + m) AS q FROM rates WHERE n > 0)
