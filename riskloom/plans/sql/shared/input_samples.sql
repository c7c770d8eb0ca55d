-- The latest boosted model's input values on both sides.
-- uses: valid_applicants AS subjects, latest_boosted AS models, input_values
SELECT 0 AS grp, side, feature AS field, input_value AS value, NULL AS level
FROM input_values JOIN subjects USING (row_id)
