-- Lines per day and status class.
SELECT date,
       CASE WHEN status >= 100 AND status < 600 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       count(*) AS lines
FROM requests GROUP BY 1, 2
