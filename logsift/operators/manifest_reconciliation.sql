-- Announced versus received line counts per delivered file.
per_file AS (
    SELECT file_id, count(DISTINCT line_no) AS received, count(*) AS n_rows FROM access_log GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.declared_lines, coalesce(p.received, 0) AS received_lines,
       coalesce(p.n_rows, 0) - coalesce(p.received, 0) AS repeated_rows,
       CASE WHEN f.declared_lines IS NULL THEN 'undeclared'
            WHEN f.declared_lines = coalesce(p.received, 0) THEN 'ok'
            WHEN coalesce(p.received, 0) < f.declared_lines THEN 'short' ELSE 'over' END AS state
FROM log_files f LEFT JOIN per_file p USING (file_id)
