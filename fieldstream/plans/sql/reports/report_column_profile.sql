WITH cells AS (
    SELECT column_name, trim(cell, ' ') AS text,
           CASE WHEN regexp_full_match(text, $decimal) AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS number
    FROM report_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no, estacion, fecha))))
)
SELECT column_name, count(*) FILTER (coalesce(text, '') = '') AS missing,
       count(*) FILTER (text != '' AND number IS NULL) AS unparsable, count(number) AS numbers,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cells GROUP BY column_name
