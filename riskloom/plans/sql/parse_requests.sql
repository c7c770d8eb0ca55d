-- uses: request_values, request_errors
SELECT request_id, position, received_at,
    min(content) FILTER (field = 'checking_account') AS checking_account,
    min(number) FILTER (field = 'duration')::INT AS duration,
    min(content) FILTER (field = 'credit_history') AS credit_history,
    min(content) FILTER (field = 'purpose') AS purpose,
    min(number) FILTER (field = 'credit_amount') AS credit_amount,
    min(content) FILTER (field = 'savings_account') AS savings_account,
    min(content) FILTER (field = 'employment_since') AS employment_since,
    min(number) FILTER (field = 'installment_rate')::INT AS installment_rate,
    min(content) FILTER (field = 'personal_status') AS personal_status,
    min(content) FILTER (field = 'other_debtors') AS other_debtors,
    min(number) FILTER (field = 'residence_since')::INT AS residence_since,
    min(content) FILTER (field = 'property') AS property,
    min(number) FILTER (field = 'age')::INT AS age,
    min(content) FILTER (field = 'other_installments') AS other_installments,
    min(content) FILTER (field = 'housing') AS housing,
    min(number) FILTER (field = 'existing_credits')::INT AS existing_credits,
    min(content) FILTER (field = 'job') AS job,
    min(number) FILTER (field = 'num_dependents')::INT AS num_dependents,
    min(content) FILTER (field = 'telephone') AS telephone,
    min(content) FILTER (field = 'foreign_worker') AS foreign_worker
FROM request_values
WHERE request_id NOT IN (SELECT request_id FROM request_errors)
GROUP BY ALL
