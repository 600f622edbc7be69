WITH RECURSIVE
members AS MATERIALIZED (
    SELECT host, endpoint, count(*) OVER (PARTITION BY host) AS size
    FROM (SELECT DISTINCT host, endpoint FROM log_records WHERE host <> '' AND status = 404)
    QUALIFY size >= 10),
links AS MATERIALIZED (
    SELECT a.host, b.host AS partner
    FROM members AS a JOIN members AS b USING (endpoint)
    GROUP BY a.host, b.host, a.size, b.size
    HAVING 2 * count(*) >= a.size + b.size - count(*)),
connected(origin, host) AS (
    SELECT host, host FROM members
    UNION
    SELECT origin, partner FROM connected JOIN links USING (host)),
named AS (SELECT host, min(origin) AS campaign FROM connected GROUP BY host),
sizes AS (
    SELECT campaign, count(DISTINCT host) AS campaign_hosts,
           count(DISTINCT endpoint) AS campaign_endpoints
    FROM named JOIN members USING (host)
    GROUP BY campaign)
SELECT host, campaign, campaign_hosts, campaign_endpoints FROM named JOIN sizes USING (campaign)
