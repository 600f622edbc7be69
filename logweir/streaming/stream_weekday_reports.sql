SELECT day_of_week, sum(hits)::BIGINT AS requests,
       first(endpoint ORDER BY hits DESC, endpoint) AS endpoint, max(hits) AS endpoint_count,
       sum(misses)::BIGINT AS not_found
FROM (SELECT day_of_week, endpoint, count(*) AS hits, count(*) FILTER (status = 404) AS misses
      FROM {{message_records}}
      GROUP BY ALL)
GROUP BY day_of_week
