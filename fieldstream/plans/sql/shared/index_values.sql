-- The last delivered index value per area, parcel, date and product.
csv_lines AS (
    SELECT payload_id, area_id, string_split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_payloads)
    WHERE kind = 'values' AND status = 200 AND area_id IS NOT NULL
),
index_values AS (
    SELECT area_id, try_cast(fields[1] AS BIGINT) AS parcel_id, try_cast(fields[2] AS DATE) AS value_date,
           fields[3] AS product_name,
           CASE WHEN regexp_full_match(fields[4], $decimal) AND isfinite(try_cast(fields[4] AS DOUBLE))
                THEN try_cast(fields[4] AS DOUBLE) END AS index_value
    FROM csv_lines
    WHERE line_no > 1 AND len(fields) = 4 AND regexp_full_match(fields[1], '[+-]?\d+') AND parcel_id IS NOT NULL
      AND regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND value_date IS NOT NULL AND fields[3] != ''
    QUALIFY row_number() OVER (PARTITION BY area_id, parcel_id, value_date, product_name
                               ORDER BY payload_id DESC, line_no DESC) = 1
)
