SELECT area_id, area_name,
       coalesce(list({'product_id': product_id, 'product_name': product_name} ORDER BY product_id)
                    FILTER (product_id IS NOT NULL), []) AS products
FROM areas LEFT JOIN area_products USING (area_id) GROUP BY 1, 2
