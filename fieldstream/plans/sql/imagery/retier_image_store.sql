WITH $objects
SELECT object_key, tier,
       CASE WHEN image_date < DATE '2025-01-01' THEN 'cold' WHEN image_date IS NOT NULL THEN 'hot' END AS target_tier,
       CASE WHEN image_date IS NULL THEN 'ignore'
            WHEN row_number() OVER (PARTITION BY object_key
                ORDER BY modified_at DESC, tier = target_tier DESC, tier) > 1
            THEN 'drop'
            WHEN tier = target_tier THEN 'keep' ELSE 'move' END AS action
FROM objects
