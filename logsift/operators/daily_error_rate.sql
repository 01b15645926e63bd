-- Share of each day's requests answered with 4xx or 5xx.
SELECT date, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 600) AS errors,
       (count(*) FILTER (WHERE status >= 400 AND status < 600))::DOUBLE / count(*) AS error_rate
FROM requests GROUP BY date
