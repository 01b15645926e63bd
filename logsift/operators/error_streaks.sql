-- Runs of consecutive days whose 5xx share is at least 2%.
days AS (
    SELECT date, count(*) AS requests,
           count(*) FILTER (WHERE status >= 500 AND status < 600) AS server_errors
    FROM requests GROUP BY date
),
bad AS (
    SELECT *, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS run
    FROM days WHERE server_errors >= requests * 0.02
)
SELECT min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       sum(server_errors)::BIGINT AS server_errors, sum(requests)::BIGINT AS requests
FROM bad GROUP BY run
