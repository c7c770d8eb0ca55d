-- uses: scaler_fit, encoder_fit
SELECT app_id,
    min(scaled) FILTER (field = 'duration') AS duration,
    min(scaled) FILTER (field = 'credit_amount') AS credit_amount,
    min(scaled) FILTER (field = 'installment_rate') AS installment_rate,
    min(scaled) FILTER (field = 'residence_since') AS residence_since,
    min(scaled) FILTER (field = 'age') AS age,
    min(scaled) FILTER (field = 'existing_credits') AS existing_credits,
    min(scaled) FILTER (field = 'num_dependents') AS num_dependents,
    min(scaled) FILTER (field = 'credit_per_month') AS credit_per_month,
    coalesce(list_sort(list(feature) FILTER (NOT dropped)), []) AS indicators,
    coalesce(list_sort(list(field) FILTER (level IS NOT NULL AND dropped IS NULL)), []) AS unseen
FROM (
    SELECT app_id, field, level, dropped, e.feature, (value - mean) / scale AS scaled
    FROM cells
    LEFT JOIN encoder_fit e USING (field, level)
    LEFT JOIN scaler_fit s ON s.feature = field
    WHERE side = 'current'
)
GROUP BY app_id
