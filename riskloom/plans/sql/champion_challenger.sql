-- uses: scores_by_version AS judged, quality
WITH standings AS (
    SELECT grp, roc_auc, log_loss, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST,
        grp.model_name != 'logistic', grp.model_name, grp.version DESC) AS place
    FROM quality
), champion AS (
    SELECT app_id, probability >= 0.5 AS declines
    FROM judged JOIN standings USING (grp) WHERE place = 1
)
SELECT grp.model_name, grp.version, roc_auc, log_loss, ['champion', 'challenger'][place] AS role,
    count(*) FILTER ((probability >= 0.5) != declines) AS n_flipped
FROM standings JOIN judged USING (grp) JOIN champion USING (app_id)
GROUP BY ALL
