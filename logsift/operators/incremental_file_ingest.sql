-- Valid lines of each file name's first delivery, once per (file_name, line_no).
firsts AS (
    SELECT file_name, arg_min(file_id, (delivered_at, file_id)) AS file_id FROM log_files GROUP BY file_name
)
SELECT DISTINCT f.file_name, r.line_no, r.file_id, r.date, r.method, r.url, r.code, r.status
FROM requests r JOIN firsts f USING (file_id)
