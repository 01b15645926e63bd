-- Requests and error rates per server and day.
per_server AS (
    SELECT f.server_id, r.date, count(*) AS requests,
           count(*) FILTER (WHERE status >= 400 AND status < 500) AS client_errors,
           count(*) FILTER (WHERE status >= 500 AND status < 600) AS server_errors
    FROM requests r LEFT JOIN log_files f USING (file_id) GROUP BY 1, 2
)
SELECT p.server_id, s.server_name, p.date, p.requests, p.client_errors, p.server_errors,
       (p.client_errors + p.server_errors)::DOUBLE / p.requests AS error_rate
FROM per_server p LEFT JOIN web_servers s USING (server_id)
