-- The inputs of the "models" for the "subjects".
-- uses: cells
SELECT c.row_id, i.model_id, i.place, i.feature, i.weight,
    CASE WHEN i.level IS NULL THEN (c.value - i.mean) / i.scale
        ELSE (c.level = i.level)::DOUBLE END AS input_value
FROM cells c
JOIN (
    SELECT model_id, generate_subscripts(inputs, 1) AS place, unnest(inputs, recursive := true)
    FROM models
) i USING (field)
