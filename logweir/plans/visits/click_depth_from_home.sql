WITH RECURSIVE
links AS MATERIALIZED (SELECT DISTINCT from_endpoint, to_endpoint FROM {{steps}}),
reached(endpoint, depth, parent) USING KEY (endpoint) AS (
    SELECT '/', 0, NULL::VARCHAR
    UNION ALL
    SELECT to_endpoint, min(depth) + 1, min(from_endpoint)
    FROM reached JOIN links ON from_endpoint = endpoint
    WHERE to_endpoint NOT IN (SELECT endpoint FROM recurring.reached)
    GROUP BY to_endpoint)
SELECT * FROM reached
