-- Each (file_name, line_no) once, from its earliest delivery.
joined AS (
    SELECT f.file_name, a.line_no, a.file_id, a.value, a.received_at,
           row_number() OVER (PARTITION BY f.file_name, a.line_no ORDER BY f.delivered_at, a.file_id) AS r
    FROM access_log a JOIN log_files f USING (file_id)
)
SELECT file_name, line_no, file_id, value, received_at FROM joined WHERE r = 1
