-- The valid production applications.
-- uses: applicants
SELECT * FROM applicants WHERE is_valid AND side = 'current'
