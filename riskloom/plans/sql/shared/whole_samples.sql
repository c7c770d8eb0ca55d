-- All values of both sides, the target included, as one group.
-- uses: field_values
SELECT 0 AS grp, side, field, value, level FROM field_values
UNION ALL
SELECT 0, side, 'target', target, NULL FROM subjects WHERE target IN (0, 1)
