-- Live SKUs and those that only deliveries have a name for.
-- uses: delivery_json_fields
WITH delivered AS (
    SELECT sku_id, arg_min(item_name || coalesce(' [' || option_name || ']', ''), id) AS label
    FROM delivery_item_ro
    JOIN delivery_json_fields USING (id)
    WHERE item_name IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(k.id, d.sku_id) AS sku_id, coalesce(name, label) AS sku_nm,
       if(name IS NOT NULL, 'master', if(label IS NOT NULL, 'delivery', NULL)) AS name_source, sku_code,
       if(sku_group_id IS NOT NULL AND group_deleted_at IS NULL, biz_partner_id, NULL) AS biz_partner_id, composition_type,
       CASE WHEN k.id IN (SELECT sku_id FROM bundled_sku_ro) THEN 'BOM완제품'
            WHEN k.id IN (SELECT bundled_sku_id FROM bundled_sku_ro) THEN 'BOM구성요소'
            WHEN k.id IS NOT NULL THEN 'SINGLE'
       END AS bom_type
FROM (FROM sku_ro WHERE deleted_at IS NULL) k
FULL JOIN delivered d ON d.sku_id = k.id
