-- Daily counts of blank requests, missing verbs and lower-case verbs.
classified AS (
    SELECT date,
           CASE WHEN method IS NULL THEN 'blank_request'
                WHEN method = 'NONE' THEN 'no_method'
                WHEN method <> upper(method) THEN 'lower_case_method' END AS kind
    FROM requests
)
SELECT date, kind, count(*) AS lines FROM classified WHERE kind IS NOT NULL GROUP BY date, kind
