SELECT from_endpoint, to_endpoint, count(*) AS transitions, count(DISTINCT host) AS hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS probability
FROM {{steps}}
GROUP BY from_endpoint, to_endpoint
