-- uses: reported_labels
SELECT app_id, branch_id, applied_at, coalesce(l.target, a.target) AS target,
    CASE WHEN coalesce(l.target, a.target) IS DISTINCT FROM a.target THEN 'updated'
        ELSE 'kept' END AS action
FROM applications a LEFT JOIN reported_labels l USING (app_id)
UNION ALL
SELECT DISTINCT app_id, branch_id, applied_at, target, 'inserted'
FROM arrivals JOIN reported_labels USING (app_id)
WHERE app_id NOT IN (SELECT app_id FROM applications)
