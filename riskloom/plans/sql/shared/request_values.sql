-- Every field of every applicant object, with its value or its error.
-- uses: request_entries
WITH expected AS (
    SELECT request_id, position, received_at, unnest([
        ('checking_account', 'code', NULL, NULL),
        ('duration', 'int', 1, 2147483647),
        ('credit_history', 'code', NULL, NULL),
        ('purpose', 'code', NULL, NULL),
        ('credit_amount', 'double', 5e-324, 1.7976931348623157e+308),
        ('savings_account', 'code', NULL, NULL),
        ('employment_since', 'code', NULL, NULL),
        ('installment_rate', 'int', 1, 4),
        ('personal_status', 'code', NULL, NULL),
        ('other_debtors', 'code', NULL, NULL),
        ('residence_since', 'int', 1, 4),
        ('property', 'code', NULL, NULL),
        ('age', 'int', 18, 100),
        ('other_installments', 'code', NULL, NULL),
        ('housing', 'code', NULL, NULL),
        ('existing_credits', 'int', 1, 2147483647),
        ('job', 'code', NULL, NULL),
        ('num_dependents', 'int', 0, 2147483647),
        ('telephone', 'code', NULL, NULL),
        ('foreign_worker', 'code', NULL, NULL)
    ]::STRUCT(field VARCHAR, kind VARCHAR, low DOUBLE, high DOUBLE)[], recursive := true)
    FROM request_entries
    WHERE json_type(entry) = 'OBJECT'
), given AS (
    SELECT request_id, position, field, arg_max(item, place) AS item
    FROM (
        SELECT request_id, position, unnest(json_keys(entry)) AS field,
            unnest(json_extract(entry, '$.*')) AS item,
            generate_subscripts(json_keys(entry), 1) AS place
        FROM request_entries
        WHERE json_type(entry) = 'OBJECT'
    )
    GROUP BY ALL
)
SELECT request_id, position, received_at, field,
    json_extract_string(item, '$') AS content,
    CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?') THEN content::DOUBLE END AS number,
    CASE WHEN given.field IS NULL THEN 'missing'
        WHEN kind = 'code' THEN CASE WHEN json_type(item) = 'VARCHAR' THEN NULL ELSE 'type' END
        WHEN number IS NULL THEN 'type'
        WHEN kind = 'int' AND number IS DISTINCT FROM try_cast(number AS INT) THEN 'type'
        WHEN number NOT BETWEEN low AND high THEN 'range' END AS error
FROM expected LEFT JOIN given USING (request_id, position, field)
