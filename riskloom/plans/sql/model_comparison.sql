-- uses: scores_by_rival AS judged, quality
SELECT a.grp.own AS model_a, b.grp.own AS model_b, a.n_rows AS n_cases,
    a.roc_auc AS auc_a, b.roc_auc AS auc_b,
    CASE WHEN auc_a > auc_b THEN model_a WHEN auc_b > auc_a THEN model_b END AS better,
    (SELECT count(*) FROM judged j WHERE j.grp = a.grp AND disagrees) AS n_disagree
FROM quality a JOIN quality b ON a.grp.own = b.grp.rival AND a.grp.rival = b.grp.own
WHERE a.grp.own < b.grp.own
