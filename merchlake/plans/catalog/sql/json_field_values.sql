-- The top-level fields of the delivery items' JSON.
SELECT items.id AS row_key, fields.key AS json_key,
       if(fields.type IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(fields.value, '$')) AS value
FROM (SELECT id, try_cast(item_info AS JSON) AS document FROM delivery_item_ro) items, json_each(document) fields
WHERE json_type(document) = 'OBJECT'
