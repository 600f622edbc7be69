SELECT *, row_number() OVER by_bytes AS rank,
       sum(total_bytes) OVER by_bytes / nullif(sum(total_bytes) OVER (), 0) AS cumulative_share
FROM (SELECT endpoint, count(*) AS requests, sum(coalesce(content_size, 0))::BIGINT AS total_bytes
      FROM log_records
      GROUP BY ALL)
WINDOW by_bytes AS (ORDER BY total_bytes DESC, endpoint)
