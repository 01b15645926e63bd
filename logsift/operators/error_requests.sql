-- Requests answered with a 4xx or 5xx status.
SELECT file_id, line_no, date, method, url, code, status
FROM requests WHERE status >= 400 AND status < 600
