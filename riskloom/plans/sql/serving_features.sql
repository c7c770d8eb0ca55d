-- uses: valid_arrivals AS subjects, latest_boosted AS models, input_values
SELECT app_id, list(input_value ORDER BY place) AS features
FROM input_values JOIN subjects USING (row_id)
GROUP BY app_id
