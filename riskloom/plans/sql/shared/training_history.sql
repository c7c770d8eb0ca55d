-- The valid, labelled applications of the history.
-- uses: applicants
SELECT * FROM applicants WHERE is_valid AND side = 'reference' AND target IN (0, 1)
