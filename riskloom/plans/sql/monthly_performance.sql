-- uses: scores_by_month AS judged, quality
SELECT grp AS month, n_rows, roc_auc, f1, "precision", recall, log_loss FROM quality
