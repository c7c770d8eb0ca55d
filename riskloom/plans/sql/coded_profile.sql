-- uses: applicants AS subjects, cells
SELECT side, field, count(level) AS n_values,
    count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (level = '') AS n_empty,
    count(DISTINCT level) AS n_distinct,
    first(level ORDER BY copies DESC, level) AS most_common,
    max(copies) / nullif(n_values, 0) AS most_common_share
FROM (
    SELECT *, count(level) OVER (PARTITION BY side, field, level) AS copies
    FROM cells WHERE NOT is_numeric AND NOT is_derived
)
GROUP BY side, field
