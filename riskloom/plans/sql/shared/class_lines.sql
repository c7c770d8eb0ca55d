-- The five lines of a classification report for each group of the "judged" rows.
-- uses: quality
WITH classes AS (
    SELECT grp, label,
        coalesce(hits / nullif(hits + false_alarms, 0), 0) AS "precision",
        coalesce(hits / nullif(hits + misses, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        hits + misses AS support
    FROM (
        SELECT grp, 'Bad Credit' AS label, tp AS hits, fp AS false_alarms, fn AS misses FROM quality
        UNION ALL
        SELECT grp, 'Good Credit', tn, fn, fp FROM quality
    )
)
SELECT * FROM classes
UNION ALL
SELECT grp, 'accuracy', NULL, NULL, (tp + tn) / n_rows, n_rows FROM quality
UNION ALL
SELECT grp, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY grp
UNION ALL
SELECT grp, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY grp
