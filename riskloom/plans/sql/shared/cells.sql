-- One row per field of every row of "subjects". The value of a number is null unless it is finite.
SELECT * EXCLUDE (cell), cell.field, cell.raw, cell.level,
    CASE WHEN isfinite(cell.raw) THEN cell.raw END AS value,
    cell.field IN ('duration', 'credit_amount', 'installment_rate', 'residence_since', 'age',
        'existing_credits', 'num_dependents', 'credit_per_month') AS is_numeric,
    cell.field IN ('credit_per_month', 'age_group') AS is_derived,
    cell.level IS NULL AND coalesce(isnan(cell.raw), true) AS is_missing
FROM (
    SELECT *, unnest([
        ('checking_account', NULL, checking_account),
        ('duration', duration, NULL),
        ('credit_history', NULL, credit_history),
        ('purpose', NULL, purpose),
        ('credit_amount', credit_amount, NULL),
        ('savings_account', NULL, savings_account),
        ('employment_since', NULL, employment_since),
        ('installment_rate', installment_rate, NULL),
        ('personal_status', NULL, personal_status),
        ('other_debtors', NULL, other_debtors),
        ('residence_since', residence_since, NULL),
        ('property', NULL, property),
        ('age', age, NULL),
        ('other_installments', NULL, other_installments),
        ('housing', NULL, housing),
        ('existing_credits', existing_credits, NULL),
        ('job', NULL, job),
        ('num_dependents', num_dependents, NULL),
        ('telephone', NULL, telephone),
        ('foreign_worker', NULL, foreign_worker),
        ('credit_per_month', credit_per_month, NULL),
        ('age_group', NULL, age_group)
    ]::STRUCT(field VARCHAR, raw DOUBLE, level VARCHAR)[]) AS cell
    FROM subjects
)
