WITH records AS {{message_records}}
SELECT * FROM {{standard_reports}}
