-- Daily counts of status fields other than three digits from 100 to 599.
SELECT date, code, count(*) AS lines FROM requests
WHERE NOT (regexp_full_match(code, '[0-9]{3}') AND code >= '100' AND code <= '599')
GROUP BY date, code
