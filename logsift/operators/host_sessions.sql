-- Visits per client host, split by more than 1800 s of silence.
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
)
SELECT host, min(instant) AS session_start, max(instant) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 600) AS errors, count(DISTINCT url) AS urls
FROM fixed GROUP BY host, s
