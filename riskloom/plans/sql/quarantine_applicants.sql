-- uses: range_checks
SELECT app_id, branch_id,
    list_sort(list(field || CASE WHEN is_missing THEN ':missing' ELSE ':range' END)) AS reasons
FROM range_checks JOIN subjects USING (side, app_id)
WHERE side = 'current' AND (is_missing OR is_below OR is_above)
GROUP BY ALL
