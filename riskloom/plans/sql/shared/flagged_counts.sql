-- For each model and threshold, and for none, the bad and good rows at or above it.
-- uses: usable_scores
SELECT DISTINCT model_name, probability AS threshold,
    sum(target) OVER downwards AS tp, sum(1 - target) OVER downwards AS fp,
    sum(target) OVER whole AS n_bad, sum(1 - target) OVER whole AS n_good
FROM usable_scores
WINDOW whole AS (PARTITION BY model_name),
    downwards AS (PARTITION BY model_name ORDER BY probability DESC)
UNION ALL
SELECT model_name, NULL, 0, 0, sum(target), sum(1 - target) FROM usable_scores GROUP BY model_name
