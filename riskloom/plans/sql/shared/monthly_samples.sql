-- Each production month's values together with the whole baseline's.
-- uses: field_values
SELECT side, field, value, level, unnest(CASE side WHEN 'current' THEN [month]
    ELSE (SELECT list(DISTINCT month) FROM subjects WHERE side = 'current') END) AS grp
FROM field_values
WHERE NOT is_derived
