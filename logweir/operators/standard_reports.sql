-- The three standard reports over the enclosing query's "records".
SELECT 'row_count' AS report, 'all' AS day_of_week, NULL::VARCHAR AS endpoint, count(*) AS count
FROM records
UNION ALL
SELECT 'top_endpoint', day_of_week, endpoint, count(*)
FROM records
GROUP BY day_of_week, endpoint
QUALIFY row_number() OVER (PARTITION BY day_of_week ORDER BY count(*) DESC, endpoint) = 1
UNION ALL
SELECT 'not_found', day_of_week, NULL, count(*)
FROM records
WHERE status = 404
GROUP BY day_of_week
