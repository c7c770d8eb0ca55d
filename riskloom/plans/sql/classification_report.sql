-- uses: usable_scores AS judged, class_lines
SELECT grp AS model_name, * EXCLUDE (grp) FROM class_lines
