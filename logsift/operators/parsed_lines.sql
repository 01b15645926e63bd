-- Raw access-log lines with their rejection reason and parsed fields, in
-- DuckDB SQL.  An independent statement of the parsing rules, used to check
-- the Spark expressions; the named queries build on the views it defines:
-- lines (every row) and requests (well-formed rows only).
located AS (
    SELECT *,
           instr(value, '[') AS p_open,
           instr(value, ']') AS p_close
    FROM access_log
),
pieces AS (
    SELECT *,
           p_open > 0 AND p_close > p_open AS has_stamp,
           CASE WHEN p_open > 0 AND p_close > p_open
                THEN substr(value, p_open + 1, p_close - p_open - 1) END AS stamp,
           substr(value, p_close + 1) AS after_stamp,
           regexp_extract(value, '"([^"]*)$', 1) AS tail
    FROM located
),
quoted AS (
    SELECT *,
           instr(after_stamp, '"') AS q1,
           substr(after_stamp, instr(after_stamp, '"') + 1) AS after_q1
    FROM pieces
),
checked AS (
    SELECT *,
           q1 > 0 AND instr(after_q1, '"') > 0 AS has_request,
           CASE WHEN regexp_full_match(stamp, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                THEN try_strptime(stamp, '%d/%b/%Y:%H:%M:%S %z') END AS instant,
           instr(value, '"') > 0 AND instr(substr(tail, 2), ' ') > 0 AS has_status
    FROM quoted
),
lines AS (
    SELECT file_id, line_no, value, received_at, stamp, instant,
           CASE WHEN NOT has_stamp THEN 'no_timestamp'
                WHEN NOT has_request THEN 'no_request'
                WHEN instant IS NULL THEN 'bad_timestamp'
                WHEN NOT has_status THEN 'no_status' END AS reason,
           CASE WHEN has_request THEN substr(after_q1, 1, instr(after_q1, '"') - 1) END AS request,
           CASE WHEN has_status THEN split_part(substr(tail, 2), ' ', 1) END AS code,
           CASE WHEN has_status THEN rtrim(split_part(substr(substr(tail, 2), instr(substr(tail, 2), ' ') + 1), ' ', 1), E' \t\r\n\f\v') END AS bytes_token
    FROM checked
),
tokenized AS (
    SELECT *,
           string_split(rtrim(request, ' '), ' ') AS toks,
           CASE WHEN request <> '' AND rtrim(request, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(request, ' '), ' ')) END AS n_tok
    FROM lines
    WHERE reason IS NULL
),
requests AS (
    SELECT file_id, line_no, value, received_at, instant,
           CAST(strptime(substr(stamp, 1, 20), '%d/%b/%Y:%H:%M:%S') AS DATE) AS date,
           CAST(substr(stamp, 13, 2) AS INTEGER) AS hour,
           CASE WHEN n_tok >= 3 OR (n_tok = 2 AND toks[1] = upper(toks[1])) THEN toks[1]
                WHEN n_tok >= 1 THEN 'NONE' END AS method,
           CASE WHEN n_tok >= 3 OR (n_tok = 2 AND toks[1] = upper(toks[1])) THEN toks[2]
                WHEN n_tok >= 1 THEN toks[1] END AS url,
           code,
           CASE WHEN regexp_full_match(code, '[+-]?[0-9]+') THEN try_cast(code AS INTEGER) END AS status,
           split_part(value, ' ', 1) AS host,
           CASE WHEN regexp_full_match(bytes_token, '[0-9]+') THEN try_cast(bytes_token AS BIGINT) END AS bytes
    FROM tokenized
)
