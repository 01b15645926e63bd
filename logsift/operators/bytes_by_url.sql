-- Requests and bytes served per URL.
SELECT url, count(*) AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes_total, max(bytes) AS bytes_max
FROM requests WHERE url IS NOT NULL GROUP BY url
