-- uses: checked_lines
SELECT line_id,
    t[1] AS checking_account,
    t[2]::INT AS duration,
    t[3] AS credit_history,
    t[4] AS purpose,
    t[5]::DOUBLE AS credit_amount,
    t[6] AS savings_account,
    t[7] AS employment_since,
    t[8]::INT AS installment_rate,
    t[9] AS personal_status,
    t[10] AS other_debtors,
    t[11]::INT AS residence_since,
    t[12] AS property,
    t[13]::INT AS age,
    t[14] AS other_installments,
    t[15] AS housing,
    t[16]::INT AS existing_credits,
    t[17] AS job,
    t[18]::INT AS num_dependents,
    t[19] AS telephone,
    t[20] AS foreign_worker,
    target
FROM checked_lines
WHERE reason IS NULL
