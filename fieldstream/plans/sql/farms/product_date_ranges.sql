WITH $entries,
dated AS (
    SELECT area_id, product_name, entry, try_cast(entry ->> 'fecha' AS DATE) AS image_date
    FROM entries
    WHERE payload_id IN (SELECT max(payload_id) FROM lists WHERE kind = 'dates' GROUP BY area_id, product_name)
      AND area_id IS NOT NULL AND product_name IS NOT NULL
      AND regexp_full_match(entry ->> 'fecha', '\d{4}-\d\d-\d\d') AND image_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, image_date ORDER BY entry_pos) = 1
),
ranges AS (SELECT *, entry ->> '$.rangos[*]' AS limits, entry ->> '$.porcentajes[*]' AS shares FROM dated)
SELECT area_id, product_name, image_date,
       unnest(generate_series(1, greatest(len(limits), len(shares))))::INTEGER AS range_pos,
       try_cast(unnest(limits) AS DOUBLE) AS upper_limit, try_cast(unnest(shares) AS DOUBLE) AS land_percent,
       try_cast(entry ->> 'nubes' AS DOUBLE) AS cloud_percent
FROM ranges
