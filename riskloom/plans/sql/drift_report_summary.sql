WITH entries AS (
    SELECT report_id, [
        entry FOR entry IN json_extract(try_cast(body AS JSON), '$.metrics[*]')
        IF json_extract_string(entry, '$.metric') = 'DatasetDriftMetric'][1] AS verdict
    FROM drift_reports
), figures AS (
    SELECT report_id,
        json_extract(verdict, '$.result.dataset_drift')::VARCHAR = 'true' AS flag,
        [try_cast(json_extract(verdict, '$.result.' || key)::VARCHAR AS DOUBLE)
            FOR key IN [
                'number_of_drifted_columns', 'number_of_columns', 'share_of_drifted_columns']
        ] AS numbers,
        [CASE WHEN x = try_cast(x AS INT) THEN x::INT ELSE 0 END FOR x IN numbers] AS wholes
    FROM entries
    WHERE verdict IS NOT NULL
)
SELECT report_id, figures.report_id IS NOT NULL AS found,
    CASE WHEN found THEN coalesce(flag, false) END AS dataset_drift_detected,
    wholes[1] AS drifted_features,
    wholes[2] AS total_features,
    CASE WHEN found THEN coalesce(numbers[3], 0) END AS drift_share
FROM drift_reports LEFT JOIN figures USING (report_id)
