-- uses: range_checks
SELECT side, field, count(*) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (is_below) AS n_below,
    count(*) FILTER (is_above) AS n_above,
    (n_below + n_above) / nullif(n_rows - n_missing, 0) AS violation_share
FROM range_checks
WHERE is_numeric
GROUP BY side, field
