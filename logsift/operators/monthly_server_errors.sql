-- Server errors per month and endpoint with the previous month's count.
per_month AS (
    SELECT strftime(date, '%Y-%m') AS month, method, url, count(method) AS count
    FROM requests WHERE status >= 500 AND status < 600 GROUP BY 1, 2, 3
)
SELECT a.month, a.method, a.url, a.count, coalesce(b.count, 0) AS previous_count
FROM per_month a LEFT JOIN per_month b
  ON strftime(CAST(strptime(a.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE), '%Y-%m') = b.month
 AND a.method IS NOT DISTINCT FROM b.method AND a.url IS NOT DISTINCT FROM b.url
