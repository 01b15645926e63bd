-- Daily counts over the valid lines among each file name's lines, each taken from its first delivery.
ranked AS (
    SELECT a.file_id, a.line_no,
           row_number() OVER (PARTITION BY f.file_name, a.line_no ORDER BY f.delivered_at, a.file_id) AS turn
    FROM access_log a JOIN log_files f USING (file_id)
),
once AS (
    SELECT DISTINCT r.file_id, r.line_no, r.date, r.method, r.code
    FROM requests r JOIN ranked k ON r.file_id = k.file_id AND r.line_no = k.line_no AND k.turn = 1
)
SELECT date, method, code, count(method) AS count FROM once GROUP BY date, method, code
