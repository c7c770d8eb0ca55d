-- uses: range_checks
SELECT applied_at::DATE AS day, sum(copies)::BIGINT AS n_deliveries, count(*) AS n_applications,
    count(*) FILTER (received_at > applied_at + INTERVAL 24 HOURS) AS n_late,
    sum(gaps)::BIGINT AS n_missing_cells,
    count(*) FILTER (is_outside) AS n_out_of_range,
    count(*) FILTER (NOT is_valid) AS n_invalid
FROM subjects
JOIN (SELECT 'current' AS side, app_id, count(*) AS copies FROM arrivals GROUP BY app_id)
    USING (side, app_id)
JOIN (
    SELECT side, app_id, count(*) FILTER (is_missing) AS gaps,
        bool_or(is_below OR is_above) AS is_outside
    FROM range_checks GROUP BY ALL
) USING (side, app_id)
GROUP BY ALL
