-- Malformed lines with the first failing check.
SELECT file_id, line_no, value, reason FROM lines WHERE reason IS NOT NULL
