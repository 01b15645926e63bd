-- Lines, late lines and the largest delivery delay per server and day.
delays AS (
    SELECT f.server_id, r.date, epoch_us(r.received_at) - epoch_us(r.instant) AS d_us
    FROM requests r LEFT JOIN log_files f USING (file_id)
)
SELECT server_id, date, count(*) AS lines, count(*) FILTER (WHERE d_us / 3600000000.0 > 48) AS late_lines,
       max(d_us / 3600000000.0) AS max_delay_hours
FROM delays GROUP BY 1, 2
