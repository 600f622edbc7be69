WITH pieces AS (
    SELECT request_no, unnest(string_split(regexp_extract(endpoint, '^[^?#]*\?([^#]*)', 1), '&'))
               AS piece
    FROM (SELECT row_number() OVER () AS request_no, endpoint FROM log_records)),
named AS (
    SELECT request_no, unnest(regexp_extract(piece, '(?s)^([^=]*)=?(.*)',
           ['param_name', 'param_value']))
    FROM pieces
    WHERE piece <> '')
SELECT param_name, count(*) AS uses, count(DISTINCT request_no) AS requests,
       count(DISTINCT param_value) AS distinct_values,
       first(param_value ORDER BY value_uses DESC, param_value) AS top_value,
       max(value_uses) AS top_value_uses
FROM (SELECT *, count(*) OVER (PARTITION BY param_name, param_value) AS value_uses FROM named)
GROUP BY ALL
