-- uses: flagged_counts
SELECT model_name, (tp + fp)::BIGINT AS n_flagged, threshold,
    fp / nullif(n_good, 0) AS fpr, tp / nullif(n_bad, 0) AS tpr
FROM flagged_counts
