-- Share of each month's lines per method.
per_method AS (
    SELECT strftime(date, '%Y-%m') AS month, method, count(*) AS lines FROM requests GROUP BY 1, 2
)
SELECT month, method, lines, lines::DOUBLE / sum(lines) OVER (PARTITION BY month) AS share FROM per_method
