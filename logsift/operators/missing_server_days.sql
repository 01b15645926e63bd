-- Days of the observed span on which an active server sent no valid line.
span AS (SELECT min(date) AS lo, max(date) AS hi FROM requests),
calendar AS (SELECT CAST(d AS DATE) AS date FROM span, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)),
active AS (
    SELECT s.server_id, c.date FROM web_servers s JOIN calendar c
      ON s.active_from <= c.date AND (s.retired_on IS NULL OR c.date <= s.retired_on)
),
present AS (SELECT DISTINCT f.server_id, r.date FROM requests r JOIN log_files f USING (file_id))
SELECT a.server_id, a.date FROM active a ANTI JOIN present p ON a.server_id = p.server_id AND a.date = p.date
