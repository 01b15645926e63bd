-- Days whose 5xx count exceeds the previous seven days' mean by three standard deviations.
days AS (
    SELECT date, count(*) FILTER (WHERE status >= 500 AND status < 600) AS server_errors
    FROM requests GROUP BY date
),
calendar AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(date) AS lo, max(date) AS hi FROM days), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
),
filled AS (
    SELECT c.date, coalesce(d.server_errors, 0)::BIGINT AS server_errors
    FROM calendar c LEFT JOIN days d USING (date)
),
scored AS (
    SELECT date, server_errors,
           count(*) OVER w AS n,
           avg(server_errors) OVER w AS baseline_mean,
           stddev_pop(server_errors) OVER w AS baseline_sd
    FROM filled
    WINDOW w AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT date, server_errors, baseline_mean, baseline_sd FROM scored
WHERE n = 7 AND server_errors > baseline_mean + 3 * baseline_sd AND server_errors > 0
