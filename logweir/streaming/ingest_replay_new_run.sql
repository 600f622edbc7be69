SELECT unnest([1, 2]) AS run_no, day_of_week, count(*) AS records
FROM {{message_records}}
GROUP BY day_of_week
