-- How often one URL directly follows another within a visit (1800 s silence gap).
firsts AS (
    SELECT f.file_name, a.line_no, a.file_id,
           row_number() OVER (PARTITION BY f.file_name, a.line_no ORDER BY f.delivered_at, a.file_id) AS r
    FROM access_log a JOIN log_files f USING (file_id)
),
once AS (
    SELECT DISTINCT host, instant, url, file_name, line_no
    FROM requests JOIN firsts USING (file_id, line_no) WHERE r = 1 AND url IS NOT NULL
),
steps AS (
    SELECT host, instant, url AS from_url, lead(url) OVER w AS to_url, lead(instant) OVER w AS later
    FROM once WINDOW w AS (PARTITION BY host ORDER BY instant, file_name, line_no)
)
SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT host) AS hosts
FROM steps WHERE epoch(later) - epoch(instant) <= 1800 GROUP BY from_url, to_url
