-- The stored cells of both sides, each judged against its field's range.
-- uses: applicants AS subjects, cells
SELECT side, app_id, field, is_numeric, is_missing,
    is_numeric AND NOT is_missing AND CASE field WHEN 'credit_amount' THEN raw <= 0
        WHEN 'age' THEN raw < 18 WHEN 'num_dependents' THEN raw < 0 ELSE raw < 1 END AS is_below,
    NOT is_missing AND CASE field WHEN 'credit_amount' THEN raw = 'inf'::DOUBLE
        WHEN 'age' THEN raw > 100 WHEN 'installment_rate' THEN raw > 4
        WHEN 'residence_since' THEN raw > 4 ELSE false END AS is_above
FROM cells
WHERE NOT is_derived
