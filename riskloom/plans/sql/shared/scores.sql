-- The "subjects" with what each of the "models" says about them.
-- uses: input_values, reached_leaves
SELECT s.*, model_name, version,
    1 / (1 + exp(-(intercept + total))) AS probability,
    CASE WHEN probability >= 0.5 THEN 'bad' ELSE 'good' END AS risk_label,
    round(probability, 4) AS probability_bad,
    round_even((1 - probability) * 1000, 0)::INT AS risk_score
FROM (
    SELECT row_id, model_id, list_sum(list(term ORDER BY term)) AS total
    FROM (
        SELECT row_id, model_id, weight * input_value AS term FROM input_values
        UNION ALL
        SELECT row_id, model_id, leaf FROM reached_leaves
    )
    GROUP BY ALL
)
JOIN subjects s USING (row_id)
JOIN models USING (model_id)
