-- uses: checked_lines
SELECT line_id, file_name, reason, n_tokens, field FROM checked_lines WHERE reason IS NOT NULL
