-- Distinct hosts per day and the busiest host's share.
per_host AS (SELECT date, host, count(*) AS n FROM requests GROUP BY 1, 2)
SELECT date, count(*) AS hosts, sum(n)::BIGINT AS requests, max(n)::DOUBLE / sum(n) AS top_share
FROM per_host GROUP BY date
