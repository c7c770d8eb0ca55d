-- uses: field_values
SELECT field, level, CASE min(side) WHEN 'current' THEN 'new' ELSE 'missing' END AS change,
    count(*) AS n_rows, min(applied_at) AS first_seen, max(applied_at) AS last_seen
FROM field_values
WHERE NOT is_numeric AND NOT is_derived
GROUP BY field, level
HAVING count(DISTINCT side) = 1
