-- uses: field_values
WITH levels AS (
    SELECT field, level, sum(n)::BIGINT AS n_rows,
        list_position([
            'checking_account', 'credit_history', 'purpose', 'savings_account', 'employment_since',
            'personal_status', 'other_debtors', 'property', 'other_installments', 'housing', 'job',
            'telephone', 'foreign_worker', 'age_group'], field) AS field_order,
        CASE WHEN field = 'age_group'
            THEN list_position(['young', 'adult', 'middle', 'senior'], level) END AS age_order
    FROM (
        SELECT field, level, 1 AS n FROM field_values
        WHERE side = 'reference' AND target IN (0, 1) AND NOT is_numeric
        UNION ALL
        SELECT 'age_group', unnest(['young', 'adult', 'middle', 'senior']), 0
    )
    GROUP BY field, level
)
SELECT field, level, n_rows, dropped,
    CASE WHEN NOT dropped THEN field || '_' || level END AS feature,
    CASE WHEN NOT dropped THEN 7 + row_number() OVER (
        PARTITION BY dropped ORDER BY field_order, age_order, level) END::INT AS position
FROM (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY age_order, level) = 1 AS dropped
    FROM levels
)
