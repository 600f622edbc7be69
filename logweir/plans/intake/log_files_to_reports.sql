WITH lines AS (
    SELECT unnest(string_split(array_to_string(lines, ' || '), ' || ')) AS line
    FROM {{file_frames}}),
records AS (SELECT * FROM {{parsed_lines}} WHERE real_time IS NOT NULL)
SELECT * FROM {{standard_reports}}
