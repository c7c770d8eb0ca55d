-- The values of both sides, grouped by branch.
-- uses: field_values
SELECT branch_id AS grp, side, field, value, level FROM field_values WHERE NOT is_derived
