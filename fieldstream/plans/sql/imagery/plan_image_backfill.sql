WITH requests AS (
    SELECT area_id, product_id, window_start, least(window_start + 12, DATE '2025-01-11') AS window_end, product_name
    FROM (SELECT *, unnest(generate_series(DATE '2024-09-18', DATE '2025-01-11', INTERVAL 13 DAYS))::DATE
        AS window_start
          FROM area_products WHERE product_name IS NOT NULL)
)
SELECT * FROM requests
WHERE NOT EXISTS (
    SELECT 1 FROM satellite_images image
    WHERE image.area_id = requests.area_id AND image.product_id = requests.product_id
      AND date_time::DATE BETWEEN window_start AND window_end
)
