SELECT lag(real_time) OVER (ORDER BY real_time) AS gap_start, real_time AS gap_end,
       epoch_second - epoch(gap_start)::BIGINT AS gap_seconds
FROM {{timed_records}}
QUALIFY gap_seconds > 600
