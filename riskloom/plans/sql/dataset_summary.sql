-- uses: applicants AS subjects, cells
WITH by_row AS (
    SELECT side, app_id, count(*) FILTER (is_missing) AS gaps,
        list(coalesce(level, nullif(raw, 'nan')::VARCHAR) ORDER BY field) AS content
    FROM cells WHERE NOT is_derived GROUP BY ALL
), by_field AS (
    SELECT side, field, count(DISTINCT (raw, level)) FILTER (NOT is_missing) AS n_distinct
    FROM cells WHERE NOT is_derived GROUP BY ALL
)
SELECT side, count(*) AS n_rows,
    CASE side WHEN 'current' THEN (SELECT count(*) FROM arrivals) - n_rows ELSE 0 END
        AS n_redelivered,
    sum(gaps)::BIGINT AS n_missing_cells,
    count(*) FILTER (gaps > 0) AS n_incomplete_rows,
    n_rows - count(DISTINCT content) AS n_duplicate_rows,
    (SELECT count(*) FROM by_field WHERE side = r.side AND n_distinct = 1)::INT
        AS n_constant_fields,
    (SELECT count(*) FROM by_field WHERE side = r.side AND n_distinct = 0)::INT AS n_empty_fields
FROM by_row r
GROUP BY side
