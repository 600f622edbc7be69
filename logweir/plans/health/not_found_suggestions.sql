WITH paths AS (
    SELECT regexp_extract(endpoint, '^[^?#]*') AS path,
           count(*) FILTER (status BETWEEN 200 AND 299) AS successes,
           count(*) FILTER (status = 404) AS not_found
    FROM log_records
    WHERE path <> ''
    GROUP BY ALL),
-- Each path with one code point cut out, and whole as cut 0.
variants AS (
    SELECT *, CASE WHEN cut = 0 THEN path ELSE left(path, cut - 1) || substr(path, cut + 1) END
               AS variant
    FROM (SELECT *, unnest(range(length(path) + 1)) AS cut FROM paths)),
neighbours AS (
    SELECT DISTINCT missing.path AS missing_path, missing.not_found, served.path, served.successes
    FROM variants AS missing JOIN variants AS served USING (variant)
    WHERE missing.successes = 0 AND missing.not_found > 0 AND served.successes > 0
      AND (missing.cut = served.cut OR missing.cut = 0 OR served.cut = 0))
SELECT missing_path, not_found, count(*) AS candidates,
       first(path ORDER BY successes DESC, path) AS suggested_path,
       max(successes) AS suggested_successes
FROM neighbours
GROUP BY ALL
