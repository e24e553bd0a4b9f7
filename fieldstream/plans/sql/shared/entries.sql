-- The successful payloads that hold a list of objects, and one row per object.
payload_json AS (
    SELECT payload_id, kind, area_id, product_name,
           CASE WHEN json_valid(body) THEN CASE WHEN kind = 'user' THEN body -> 'areas' ELSE body::JSON END END AS doc
    FROM landed_payloads
    WHERE status = 200 OR kind NOT IN ('user', 'products', 'dates')
),
lists AS (
    SELECT *, json_extract(doc, '$[*]') AS items
    FROM payload_json
    WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*]'))
),
entries AS (
    SELECT payload_id, kind, area_id, product_name, unnest(items) AS entry,
           generate_subscripts(items, 1)::INTEGER AS entry_pos
    FROM lists
)
