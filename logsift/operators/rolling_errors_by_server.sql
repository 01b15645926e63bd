-- Seven-day sliding error windows per server.
error_days AS (
    SELECT f.server_id, r.date, count(r.url) AS n FROM requests r LEFT JOIN log_files f USING (file_id)
    WHERE r.status >= 400 AND r.status < 600 GROUP BY 1, 2
)
SELECT server_id, CAST(date - CAST(k AS INTEGER) AS DATE) AS window_start,
       CAST(date - CAST(k AS INTEGER) + 7 AS DATE) AS window_end, sum(n)::BIGINT AS error_count
FROM error_days, range(7) AS t(k) GROUP BY 1, 2, 3
