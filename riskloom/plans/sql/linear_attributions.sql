-- uses: valid_applicants AS subjects, latest_logistic AS models, input_values, scores
WITH backgrounds AS (
    SELECT feature, weight, avg(input_value) AS background
    FROM input_values JOIN subjects USING (row_id)
    WHERE side = 'reference'
    GROUP BY ALL
)
SELECT app_id, feature, input_value, weight * (input_value - background) AS attribution,
    (SELECT intercept FROM models) + (SELECT sum(weight * background) FROM backgrounds)
        AS base_value,
    probability
FROM input_values JOIN scores USING (row_id) LEFT JOIN backgrounds USING (feature, weight)
WHERE side = 'current'
