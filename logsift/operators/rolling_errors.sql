-- 4xx and 5xx responses per seven-day window sliding by one day.
error_days AS (
    SELECT date, count(url) AS n FROM requests
    WHERE status >= 400 AND status < 600 GROUP BY date
)
SELECT CAST(date - CAST(k AS INTEGER) AS DATE) AS window_start,
       CAST(date - CAST(k AS INTEGER) + 7 AS DATE) AS window_end,
       sum(n) AS error_count
FROM error_days, range(7) AS t(k)
GROUP BY 1, 2
