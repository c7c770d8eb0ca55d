-- uses: drift_report_summary
SELECT report_id, branch_id, drift_share,
    printf('[DRIFT ALERT] %d/%d features drifted (%.1f%%). Dataset drift detected: %s. ',
        drifted_features, total_features, drift_share * 100,
        CASE WHEN dataset_drift_detected THEN 'True' ELSE 'False' END)
    || 'Consider retraining the model.' AS message
FROM drift_report_summary JOIN drift_reports USING (report_id)
WHERE drift_share > 0.3 OR dataset_drift_detected
