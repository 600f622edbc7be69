SELECT day_of_week, status_class, len(sizes) AS responses, sizes[1] AS min_size,
       sizes[(50 * responses + 99) // 100] AS p50,
       sizes[(90 * responses + 99) // 100] AS p90,
       sizes[(99 * responses + 99) // 100] AS p99,
       sizes[responses] AS max_size
FROM (SELECT day_of_week, {{status_class}} AS status_class,
             list(content_size ORDER BY content_size) AS sizes
      FROM log_records
      WHERE content_size IS NOT NULL
      GROUP BY ALL)
