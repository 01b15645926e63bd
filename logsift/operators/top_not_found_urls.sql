-- The twenty most frequent 404 URLs per month, ties by URL.
counted AS (
    SELECT strftime(date, '%Y-%m') AS month, url, count(*) AS count
    FROM requests WHERE code = '404' AND url IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, url) AS INTEGER) AS rank, url, count
    FROM counted
)
SELECT month, rank, url, count FROM ranked WHERE rank <= 20
