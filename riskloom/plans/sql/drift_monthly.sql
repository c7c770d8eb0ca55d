-- uses: monthly_samples AS samples, distance_verdicts
SELECT grp AS month, field, n_current, method, score, drifted FROM distance_verdicts
