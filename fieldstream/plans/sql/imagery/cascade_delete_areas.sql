WITH $vendor,
counted AS (
    SELECT area_id, area_id IN (SELECT area_id FROM vendor_areas WHERE active = 'false') AS deleted,
           (SELECT count(*) FROM area_products child WHERE child.area_id = areas.area_id) AS products,
           (SELECT count(*) FROM satellite_images child WHERE child.area_id = areas.area_id) AS images
    FROM areas
)
SELECT area_id, deleted, products AS products_before, CASE WHEN deleted THEN 0 ELSE products END AS products_after,
       images AS images_before, CASE WHEN deleted THEN 0 ELSE images END AS images_after
FROM counted
