WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY host, log_date) AS basket, endpoint
    FROM {{timed_records}}
    WHERE host <> '' AND endpoint <> ''),
limits AS (SELECT max(basket) AS total, greatest(5, (max(basket) + 199) // 200) AS needed
           FROM members),
singles AS (
    SELECT * FROM members QUALIFY count(*)
               OVER (PARTITION BY endpoint) >= (SELECT needed FROM limits)),
pairs AS (
    SELECT basket, a.endpoint AS endpoint_a, b.endpoint AS endpoint_b
    FROM singles AS a JOIN singles AS b USING (basket)
    WHERE a.endpoint < b.endpoint
    QUALIFY count(*) OVER (PARTITION BY a.endpoint, b.endpoint) >= (SELECT needed FROM limits))
SELECT endpoint_a, endpoint_b, endpoint_c, count(*) AS baskets,
       count(*) / (SELECT total FROM limits) AS support
FROM (SELECT endpoint_a, endpoint_b, NULL::VARCHAR AS endpoint_c FROM pairs
      UNION ALL
      SELECT endpoint_a, endpoint_b, endpoint FROM pairs JOIN singles USING (basket)
      WHERE endpoint_b < endpoint)
GROUP BY endpoint_a, endpoint_b, endpoint_c
HAVING count(*) >= (SELECT needed FROM limits)
