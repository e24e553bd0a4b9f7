$entries,
-- The vendor's areas as last listed, and the products of the active ones.
vendor_entries AS (
    SELECT *, CASE WHEN regexp_full_match(entry ->> 'id', '[+-]?\d+') THEN try_cast(entry ->> 'id' AS BIGINT) END AS id,
           entry ->> 'nombre' AS name, entry ->> 'titulo' AS title
    FROM entries
),
vendor_areas AS (
    SELECT id AS area_id, name AS area_name, title AS area_title, entry ->> 'activo' AS active
    FROM vendor_entries WHERE kind = 'user' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY payload_id DESC, entry_pos DESC) = 1
),
work_items AS (
    SELECT area_id, area_name, area_title, id AS product_id, name AS product_name, title AS product_title
    FROM vendor_entries JOIN vendor_areas USING (area_id)
    WHERE active = 'true' AND id IS NOT NULL
      AND payload_id IN (SELECT max(payload_id) FROM lists WHERE kind = 'products' GROUP BY area_id)
    QUALIFY row_number() OVER (PARTITION BY area_id, id ORDER BY entry_pos) = 1
)
