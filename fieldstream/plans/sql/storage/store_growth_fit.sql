WITH days AS (SELECT date_time::DATE AS day, count(*) AS rows_added FROM station_registers GROUP BY ALL),
totals AS (
    SELECT day, (day - min(day) OVER ())::INTEGER AS day_index, rows_added,
           (sum(rows_added) OVER (ORDER BY day))::BIGINT AS total_rows
    FROM days
)
SELECT *, (SELECT regr_slope(total_rows, day_index) FROM totals HAVING count(*) > 1) AS slope,
       (SELECT regr_intercept(total_rows, day_index) FROM totals HAVING count(*) > 1) AS intercept
FROM totals
