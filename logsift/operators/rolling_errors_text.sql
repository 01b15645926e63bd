-- Rolling error windows rendered as labelled, tab-separated text records.
error_days AS (
    SELECT date, count(url) AS n FROM requests
    WHERE status >= 400 AND status < 600 GROUP BY date
),
windows AS (
    SELECT CAST(date - CAST(k AS INTEGER) AS DATE) AS window_start, sum(n) AS error_count
    FROM error_days, range(7) AS t(k) GROUP BY 1
)
SELECT 'from:' || chr(9) || strftime(window_start, '%Y-%m-%d') || chr(9) || 'to:' || chr(9)
       || strftime(CAST(window_start + 7 AS DATE), '%Y-%m-%d') || chr(9) || 'avg:' || chr(9)
       || CAST(error_count AS VARCHAR) || chr(10) AS value
FROM windows
