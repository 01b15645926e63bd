-- All requests per method and URL with their client and server errors.
SELECT method, url, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 500) AS client_errors,
       count(*) FILTER (WHERE status >= 500 AND status < 600) AS server_errors
FROM requests GROUP BY method, url
