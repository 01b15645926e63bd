-- Requests and errors per local day and written hour.
SELECT date, hour, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 600) AS errors
FROM requests GROUP BY date, hour
