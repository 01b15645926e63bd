-- Counts of the lines that are 30 or more days older than the newest one.
SELECT date, method, url, code, count(*) AS lines FROM requests
WHERE (SELECT max(date) FROM requests) - date >= 30 GROUP BY ALL
