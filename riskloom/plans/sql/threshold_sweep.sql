-- uses: usable_scores
SELECT model_name, "percent"::INT AS "percent",
    count(*) FILTER (NOT declined) AS n_approved,
    n_approved / count(*) AS approval_rate,
    avg(target) FILTER (NOT declined) AS approved_bad_rate,
    coalesce(avg(target) FILTER (declined), 0) AS "precision",
    coalesce(avg(declined::INT) FILTER (target = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (
    SELECT *, probability >= "percent" / 100 AS declined
    FROM (SELECT *, unnest(range(101)) AS "percent" FROM usable_scores)
)
GROUP BY model_name, "percent"
