SELECT target, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER () AS share,
    sum(n_rows) OVER () / (2 * n_rows) AS balanced_weight,
    (SELECT count(*) FROM applications WHERE target = 0) / n_rows AS boost_weight,
    ((SELECT count(*) FROM applications) - sum(n_rows) OVER ())::BIGINT AS n_unlabelled
FROM applications
WHERE target IN (0, 1)
GROUP BY target
