-- Confusion counts and quality metrics of each group of the "judged" rows, by the rank-sum formula.
SELECT grp,
    count(*) AS n_rows,
    avg(target) AS bad_rate,
    avg(probability) AS mean_probability,
    count(*) FILTER (target = 1 AND probability >= 0.5) AS tp,
    count(*) FILTER (target = 0 AND probability >= 0.5) AS fp,
    count(*) FILTER (target = 1 AND probability < 0.5) AS fn,
    count(*) FILTER (target = 0 AND probability < 0.5) AS tn,
    (sum(mean_rank * target) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    avg(-ln(least(greatest(given, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM (
    SELECT grp, target, probability,
        CASE target WHEN 1 THEN probability ELSE 1 - probability END AS given,
        (rank() OVER ranked + count(*) OVER ranked) / 2 AS mean_rank
    FROM judged
    WINDOW ranked AS (PARTITION BY grp ORDER BY probability)
)
GROUP BY grp
