-- uses: field_values
SELECT field, level,
    count(*) FILTER (side = 'reference') AS n_reference,
    avg(target) FILTER (side = 'reference') AS reference_bad_rate,
    count(*) FILTER (side = 'current') AS n_current,
    avg(target) FILTER (side = 'current') AS current_bad_rate
FROM field_values
WHERE NOT is_numeric AND target IN (0, 1)
GROUP BY ALL
