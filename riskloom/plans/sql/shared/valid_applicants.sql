-- The valid applications of both sides.
-- uses: applicants
SELECT * FROM applicants WHERE is_valid
