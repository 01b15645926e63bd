-- Requests per local day, method and status text, groups of ten or more.
SELECT date, method, code, count(method) AS count
FROM requests GROUP BY date, method, code
HAVING count(method) >= 10
