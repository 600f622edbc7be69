WITH members AS (
    SELECT host, endpoint, count(*) OVER (PARTITION BY host) AS size
    FROM (SELECT DISTINCT host, endpoint FROM log_records WHERE host <> '' AND endpoint <> '')
    QUALIFY size >= 20)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_endpoints,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b USING (endpoint)
WHERE a.host < b.host
GROUP BY a.host, b.host, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
