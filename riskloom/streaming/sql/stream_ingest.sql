-- uses: checked_lines
SELECT file_name, count(*) AS n_lines, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND target = 0) AS n_good,
    count(*) FILTER (reason IS NULL AND target = 1) AS n_bad,
    count(*) FILTER (reason IS NULL AND target IS NULL) AS n_unlabelled
FROM checked_lines
GROUP BY file_name
