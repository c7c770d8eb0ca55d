-- uses: branch_samples AS samples, verdicts
SELECT grp AS branch_id, field, method, score, drifted FROM verdicts
