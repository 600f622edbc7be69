-- The landed records that have a real time.
SELECT *, {{real_date}} AS log_date, TRY_CAST(log_time AS TIMESTAMP) AS real_time,
       epoch(real_time)::BIGINT AS epoch_second
FROM log_records
WHERE log_date IS NOT NULL
