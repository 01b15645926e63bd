-- Daily profile per server (groups of ten or more).
SELECT f.server_id, r.date, r.method, r.code, count(r.method) AS count
FROM requests r LEFT JOIN log_files f USING (file_id)
GROUP BY 1, 2, 3, 4 HAVING count(r.method) >= 10
