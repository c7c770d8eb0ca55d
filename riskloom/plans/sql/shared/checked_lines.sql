-- Raw lines as tokens, with the reason and field for which any is rejected.
SELECT *, CASE WHEN n_tokens = 0 THEN 'blank' WHEN n_tokens != 21 THEN 'token_count'
    WHEN field IS NOT NULL THEN 'bad_number' END AS reason
FROM (
    SELECT line_id, file_name,
        [nullif(nullif(token, ''), 'NA') FOR token IN string_split(content, ' ')] AS t,
        CASE WHEN content = '' THEN 0 ELSE len(t) END::INT AS n_tokens,
        CASE t[21] WHEN '1' THEN 0 WHEN '2' THEN 1 END AS target,
        CASE WHEN n_tokens != 21 THEN NULL
            WHEN NOT regexp_full_match(t[2], '-?[0-9]+')
                OR try_cast(coalesce(t[2], '0') AS INT) IS NULL THEN 'duration'
            WHEN NOT regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?') THEN 'credit_amount'
            WHEN NOT regexp_full_match(t[8], '-?[0-9]+')
                OR try_cast(coalesce(t[8], '0') AS INT) IS NULL THEN 'installment_rate'
            WHEN NOT regexp_full_match(t[11], '-?[0-9]+')
                OR try_cast(coalesce(t[11], '0') AS INT) IS NULL THEN 'residence_since'
            WHEN NOT regexp_full_match(t[13], '-?[0-9]+')
                OR try_cast(coalesce(t[13], '0') AS INT) IS NULL THEN 'age'
            WHEN NOT regexp_full_match(t[16], '-?[0-9]+')
                OR try_cast(coalesce(t[16], '0') AS INT) IS NULL THEN 'existing_credits'
            WHEN NOT regexp_full_match(t[18], '-?[0-9]+')
                OR try_cast(coalesce(t[18], '0') AS INT) IS NULL THEN 'num_dependents'
        END AS field
    FROM (SELECT *, regexp_replace(coalesce(line, ''), '\r$', '') AS content FROM application_lines)
)
