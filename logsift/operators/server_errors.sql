-- 5xx responses per method and URL.
SELECT method, url, count(method) AS count
FROM requests WHERE status >= 500 AND status < 600
GROUP BY method, url
