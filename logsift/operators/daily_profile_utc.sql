-- Daily profile keyed by the UTC day of each stamp.
SELECT CAST(instant AT TIME ZONE 'UTC' AS DATE) AS utc_date, method, code, count(method) AS count
FROM requests GROUP BY 1, 2, 3 HAVING count(method) >= 10
