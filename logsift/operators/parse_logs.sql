-- Typed request table of the well-formed lines.
SELECT file_id, line_no, date, method, url, code, status FROM requests
