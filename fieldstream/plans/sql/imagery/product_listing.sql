SELECT area_id, product_id, product_name, area_name FROM area_products JOIN areas USING (area_id)
