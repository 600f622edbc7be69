WITH RECURSIVE
links AS MATERIALIZED (
    SELECT from_endpoint, to_endpoint,
           count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS share
    FROM {{steps}}
    GROUP BY from_endpoint, to_endpoint),
nodes AS MATERIALIZED (
    SELECT endpoint, count(*) OVER () AS n
    FROM (SELECT from_endpoint AS endpoint FROM links UNION SELECT to_endpoint FROM links)),
scores(iteration, endpoint, score) AS (
    SELECT 0, endpoint, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, endpoint,
           0.15 / n + 0.85 * (coalesce(received, 0) + (1 - sum(received) OVER ()) / n)
    FROM scores
    JOIN nodes USING (endpoint)
    LEFT JOIN (SELECT to_endpoint AS endpoint, sum(score * share) AS received
               FROM links JOIN scores ON from_endpoint = endpoint
               GROUP BY to_endpoint) USING (endpoint)
    WHERE iteration < 20)
SELECT endpoint, score FROM scores WHERE iteration = 20
