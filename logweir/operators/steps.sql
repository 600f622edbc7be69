-- Each time a host went from one endpoint straight to another.
SELECT host, log_date, lag(endpoint) OVER in_order AS from_endpoint, endpoint AS to_endpoint
FROM {{timed_records}}
WHERE host <> '' AND endpoint <> ''
WINDOW in_order AS (PARTITION BY host ORDER BY epoch_second, endpoint)
QUALIFY from_endpoint <> to_endpoint AND epoch_second - lag(epoch_second) OVER in_order <= 1800
