-- Requests and errors per Monday-to-Sunday week.
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 500) AS client_errors,
       count(*) FILTER (WHERE status >= 500 AND status < 600) AS server_errors
FROM requests GROUP BY 1
