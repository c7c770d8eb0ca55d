-- uses: scores_of_history AS judged, quality, class_lines
SELECT l.* EXCLUDE (grp), grp AS version, roc_auc FROM class_lines l JOIN quality USING (grp)
