-- uses: usable_scores AS judged, quality
SELECT grp AS model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n_rows
FROM quality
