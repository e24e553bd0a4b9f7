WITH $vendor,
all_areas AS (
    SELECT *, false AS new_area FROM areas
    UNION ALL
    SELECT area_id, area_name, true FROM vendor_areas ANTI JOIN areas USING (area_id) WHERE active = 'true'
),
all_products AS (
    SELECT *, false AS new_product FROM area_products
    UNION ALL
    SELECT area_id, product_id, product_name, true FROM work_items ANTI JOIN area_products USING (area_id, product_id)
)
SELECT area_id, product_id, area_name, product_name, new_area, new_product
FROM all_areas LEFT JOIN all_products USING (area_id)
