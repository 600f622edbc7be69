WITH counts AS (
    SELECT day_of_week, endpoint, count(*) AS requests,
           count(*) FILTER ({{real_date}} < DATE '2024-02-18') AS expired,
           count(*) FILTER (status = 404) AS misses
    FROM log_records
    GROUP BY ALL)
SELECT day_of_week, sum(requests - expired)::BIGINT AS kept_records,
       sum(expired)::BIGINT AS expired_records,
       first(endpoint ORDER BY requests DESC, endpoint) AS endpoint,
       max(requests) AS endpoint_count, sum(misses)::BIGINT AS not_found
FROM counts
GROUP BY day_of_week
