-- uses: drift_monthly
SELECT month, count(*) FILTER (drifted)::INT AS drifted_features,
    drifted_features / 20 AS drift_share,
    drifted_features >= 10 AS dataset_drift,
    drifted_features > 6 AS alert,
    CASE WHEN alert THEN '[DRIFT ALERT] ' || drifted_features || '/20 features drifted ('
        || 5 * drifted_features || '.0%). Dataset drift detected: '
        || CASE WHEN dataset_drift THEN 'True' ELSE 'False' END
        || '. Consider retraining the model.' END AS message
FROM (SELECT DISTINCT month FROM subjects WHERE side = 'current')
LEFT JOIN drift_monthly USING (month)
GROUP BY month
