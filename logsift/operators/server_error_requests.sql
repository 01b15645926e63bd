-- Requests answered with a 5xx status.
SELECT file_id, line_no, date, method, url, code, status
FROM requests WHERE status >= 500 AND status < 600
