-- uses: usable_scores AS judged, quality
SELECT grp AS model_name, n_rows, roc_auc, f1, "precision", recall, log_loss FROM quality
