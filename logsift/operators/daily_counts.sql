-- Requests per local day, method and status text.
SELECT date, method, code, count(method) AS count
FROM requests GROUP BY date, method, code
