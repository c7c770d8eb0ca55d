-- The usable values of all fields on both sides.
-- uses: applicants AS subjects, cells
SELECT side, app_id, branch_id, applied_at, month, target,
    field, is_numeric, is_derived, value, level
FROM cells
WHERE value IS NOT NULL OR level IS NOT NULL
