CASE WHEN length(log_time) = 19
          AND strftime(TRY_CAST(log_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = log_time
     THEN TRY_CAST(log_time AS TIMESTAMP)::DATE END
