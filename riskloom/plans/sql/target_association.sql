-- uses: field_values
WITH counts AS (
    SELECT side, field, level, target, count(*) AS n,
        sum(n) OVER (PARTITION BY side, field, level) AS of_level,
        sum(n) OVER (PARTITION BY side, field, target) AS of_target
    FROM field_values
    WHERE NOT is_numeric AND target IN (0, 1)
    GROUP BY side, field, level, target
)
SELECT side, field, coalesce(sum(n), 0)::BIGINT AS n_values, count(DISTINCT level) AS n_levels,
    CASE WHEN n_levels > 1 AND count(DISTINCT target) > 1
        THEN sqrt(greatest(0, round(sum(n * n / (of_level * of_target)) - 1, 15))) END AS cramers_v
FROM (SELECT DISTINCT side, field FROM cells WHERE NOT is_numeric AND NOT is_derived)
LEFT JOIN counts USING (side, field)
GROUP BY side, field
