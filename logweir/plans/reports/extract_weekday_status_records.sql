SELECT * FROM log_records WHERE day_of_week = 'Sun' AND status = 404
