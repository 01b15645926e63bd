-- Busiest minute of each UTC day, ties to the earliest.
per_minute AS (
    SELECT date_trunc('minute', instant AT TIME ZONE 'UTC') AS minute, count(*) AS n FROM requests GROUP BY 1
),
ranked AS (
    SELECT CAST(minute AS DATE) AS utc_date, minute, n,
           row_number() OVER (PARTITION BY CAST(minute AS DATE) ORDER BY n DESC, minute) AS r,
           sum(n) OVER (PARTITION BY CAST(minute AS DATE)) AS day_requests
    FROM per_minute
)
SELECT utc_date, minute AS peak_minute, n AS requests, day_requests::BIGINT AS day_requests FROM ranked WHERE r = 1
