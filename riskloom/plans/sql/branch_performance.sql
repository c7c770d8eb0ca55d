-- uses: scores_by_branch AS judged, quality
SELECT grp.model_name, grp.branch_id, n_rows, bad_rate, mean_probability, roc_auc, log_loss
FROM quality
