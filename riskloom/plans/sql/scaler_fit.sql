-- uses: applicants AS subjects, cells
SELECT field AS feature, count(value) AS n_values, avg(value) AS mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM cells
WHERE side = 'reference' AND target IN (0, 1) AND is_numeric
GROUP BY field
