WITH timed AS (SELECT date_trunc('hour', real_time) AS hour_start, * FROM {{timed_records}}),
hours AS (
    SELECT hour_start, count(real_time) AS requests
    FROM (SELECT DISTINCT log_date + to_hours(hour_of_day) AS hour_start
          FROM (SELECT DISTINCT log_date FROM timed), range(24) AS day_hours(hour_of_day))
    LEFT JOIN timed USING (hour_start)
    GROUP BY ALL),
peers AS (
    SELECT own.hour_start, own.requests, peer.hour_start AS peer_start,
           peer.requests AS peer_requests,
           median(peer.requests) OVER (PARTITION BY own.hour_start) AS usual
    FROM hours AS own JOIN hours AS peer
      ON strftime(own.hour_start, '%a %H') = strftime(peer.hour_start, '%a %H')
     AND abs(date_diff('day', own.hour_start, peer.hour_start)) <= 26 * 7),
spikes AS (
    SELECT hour_start, requests, usual
    FROM peers
    GROUP BY ALL
    HAVING requests - usual > 6 * greatest(median(abs(peer_requests - usual)), 1)),
counts AS (
    SELECT hour_start, kind, suspect, count(*) AS times
    FROM (UNPIVOT timed ON host, endpoint INTO NAME kind VALUE suspect)
    WHERE suspect <> ''
    GROUP BY ALL),
excesses AS (
    SELECT own.hour_start, own.kind, own.suspect,
           own.times - median(coalesce(other.times, 0)) AS excess
    FROM counts AS own
    JOIN spikes ON spikes.hour_start = own.hour_start
    JOIN peers ON peers.hour_start = own.hour_start
    LEFT JOIN counts AS other
      ON other.hour_start = peer_start AND other.kind = own.kind AND other.suspect = own.suspect
    GROUP BY own.hour_start, own.kind, own.suspect, own.times),
main AS (
    SELECT * FROM excesses
    WHERE excess > 0
    QUALIFY row_number() OVER (PARTITION BY hour_start, kind ORDER BY excess DESC, suspect) = 1)
SELECT spikes.*,
       hosts.suspect AS top_host, hosts.excess AS top_host_excess,
       endpoints.suspect AS top_endpoint, endpoints.excess AS top_endpoint_excess,
       CASE WHEN 2 * hosts.excess >= requests - usual THEN 'one_host'
            WHEN 2 * endpoints.excess >= requests - usual THEN 'one_endpoint'
            ELSE 'broad' END AS cause
FROM spikes
LEFT JOIN main AS hosts ON hosts.hour_start = spikes.hour_start AND hosts.kind = 'host'
LEFT JOIN main AS endpoints
  ON endpoints.hour_start = spikes.hour_start AND endpoints.kind = 'endpoint'
