-- Ten busiest hosts per day, ties by host.
per_host AS (SELECT date, host, count(*) AS requests FROM requests GROUP BY 1, 2),
ranked AS (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY requests DESC, host) AS INTEGER) AS rank,
           host, requests, requests::DOUBLE / sum(requests) OVER (PARTITION BY date) AS share
    FROM per_host
)
SELECT * FROM ranked WHERE rank <= 10
