-- File names delivered more than once; same_lines compares distinct (line_no, value) sets.
multi AS (
    SELECT file_name, count(*) AS deliveries,
           arg_min(file_id, (delivered_at, file_id)) AS first_file_id, min(delivered_at) AS first_delivered_at,
           arg_max(file_id, (delivered_at, file_id)) AS last_file_id, max(delivered_at) AS last_delivered_at
    FROM log_files GROUP BY file_name HAVING count(*) >= 2
),
pairs AS (
    SELECT DISTINCT f.file_name, a.file_id, a.line_no, a.value
    FROM access_log a JOIN log_files f USING (file_id) WHERE f.file_name IN (SELECT file_name FROM multi)
),
holders AS (
    SELECT file_name, min(n) AS min_holders FROM (
        SELECT file_name, line_no, value, count(*) AS n FROM pairs GROUP BY 1, 2, 3
    ) GROUP BY file_name
)
SELECT m.file_name, m.deliveries, m.first_file_id, m.first_delivered_at, m.last_file_id, m.last_delivered_at,
       (h.min_holders IS NULL OR h.min_holders = m.deliveries) AS same_lines
FROM multi m LEFT JOIN holders h USING (file_name)
