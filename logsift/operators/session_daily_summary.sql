-- Daily visit statistics from host visits (1800 s silence gap).
ordered AS (
    SELECT host, instant, url, status,
           CASE WHEN lag(instant) OVER (PARTITION BY host ORDER BY instant) IS NULL
                  OR epoch(instant) - epoch(lag(instant) OVER (PARTITION BY host ORDER BY instant)) > 1800
                THEN 1 ELSE 0 END AS new_session
    FROM requests
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY host ORDER BY instant ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM ordered
),
fixed AS (
    SELECT host, instant, url, status, max(s) OVER (PARTITION BY host, instant) AS s FROM numbered
),
sessions AS (
    SELECT host, min(instant) AS session_start, max(instant) AS session_end, count(*) AS requests
    FROM fixed GROUP BY host, s
)
SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS utc_date, count(*) AS sessions, count(DISTINCT host) AS hosts,
       avg(requests) AS mean_requests, avg(epoch(session_end) - epoch(session_start)) AS mean_seconds
FROM sessions GROUP BY 1
