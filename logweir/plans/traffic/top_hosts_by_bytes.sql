SELECT log_date,
       (row_number() OVER (PARTITION BY log_date ORDER BY total_bytes DESC, host))::INTEGER AS rank,
       host, requests, total_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY log_date), 0) AS byte_share
FROM (SELECT log_date, host, count(*) AS requests,
             sum(coalesce(content_size, 0))::BIGINT AS total_bytes
      FROM {{timed_records}}
      WHERE host <> ''
      GROUP BY ALL)
QUALIFY rank <= 10
