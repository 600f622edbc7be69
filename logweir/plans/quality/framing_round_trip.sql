WITH frames AS {{file_frames}},
packed AS (
    SELECT *, 'pipes' AS delimiter_name, array_to_string(lines, ' || ') AS text,
           string_split(text, ' || ') AS pieces
    FROM frames
    UNION ALL
    SELECT *, 'newline', array_to_string(lines, chr(10)) AS text, string_split(text, chr(10))
    FROM frames)
SELECT file_id, delimiter_name, count(*) AS frames,
       sum(len(lines))::BIGINT AS lines_in, sum(len(pieces))::BIGINT AS lines_out,
       count(*) FILTER (pieces <> lines) AS damaged_frames, max(strlen(text)) AS max_frame_bytes
FROM packed
GROUP BY ALL
