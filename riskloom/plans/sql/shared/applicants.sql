-- Both sides, each application once, with derived fields. Production has its reported label.
-- uses: reported_labels
SELECT *,
    side || app_id AS row_id,
    date_trunc('month', applied_at)::DATE AS month,
    CASE WHEN isfinite(credit_amount) AND duration IS NOT NULL
        THEN credit_amount / greatest(duration, 1) END AS credit_per_month,
    CASE WHEN age < 1 THEN NULL WHEN age <= 25 THEN 'young' WHEN age <= 35 THEN 'adult'
        WHEN age <= 50 THEN 'middle' WHEN age <= 100 THEN 'senior' END AS age_group,
    coalesce(
        duration >= 1 AND credit_amount > 0 AND isfinite(credit_amount)
        AND installment_rate BETWEEN 1 AND 4 AND residence_since BETWEEN 1 AND 4
        AND age BETWEEN 18 AND 100 AND existing_credits >= 1 AND num_dependents >= 0
        AND checking_account || credit_history || purpose || savings_account || employment_since
            || personal_status || other_debtors || property || other_installments || housing
            || job || telephone || foreign_worker IS NOT NULL,
        false) AS is_valid
FROM (
    SELECT 'reference' AS side, * FROM applications
    UNION ALL BY NAME
    SELECT 'current' AS side, a.*, l.target
    FROM (SELECT DISTINCT * FROM arrivals) a LEFT JOIN reported_labels l USING (app_id)
)
