-- Malformed lines per server and reason with their share of the server's lines.
tagged AS (SELECT l.file_id, l.reason, f.server_id FROM lines l LEFT JOIN log_files f USING (file_id)),
totals AS (SELECT server_id, count(*) AS n_all FROM tagged GROUP BY 1),
rejected AS (
    SELECT server_id, reason, count(*) AS rejected_lines, count(DISTINCT file_id) AS files
    FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2
)
SELECT r.server_id, s.server_name, r.reason, r.rejected_lines, r.files, r.rejected_lines::DOUBLE / t.n_all AS share
FROM rejected r JOIN totals t ON r.server_id IS NOT DISTINCT FROM t.server_id
LEFT JOIN web_servers s ON s.server_id = r.server_id
