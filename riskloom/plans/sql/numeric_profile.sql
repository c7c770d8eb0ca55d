-- uses: applicants AS subjects, cells
SELECT side, field, count(value) AS n_values,
    count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (isinf(raw)) AS n_infinite,
    count(DISTINCT value) AS n_distinct,
    first(value ORDER BY copies DESC, value) AS most_common,
    min(value) AS minimum, max(value) AS maximum, avg(value) AS mean,
    stddev_samp(value) AS deviation,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75
FROM (
    SELECT *, count(value) OVER (PARTITION BY side, field, value) AS copies
    FROM cells WHERE is_numeric AND NOT is_derived
)
GROUP BY side, field
