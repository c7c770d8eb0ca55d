-- Held-out scores that can be judged, grouped by model.
SELECT *, model_name AS grp
FROM holdout_scores
WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
