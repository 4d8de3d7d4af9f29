-- The three work order sheets together, by start and by creation of the delivery.
WITH items AS (
    SELECT basis, date_trunc('week', instant + INTERVAL 9 HOUR)::DATE AS week_start, d.biz_partner_id, warehouse_id,
           product_id, sku_id, quantity, composition_type = 'BOM' AS is_assembled,
           sku_id IN (SELECT bundled_sku_id FROM bundled_sku_ro) AS is_component
    FROM (SELECT *, unnest(['started_at', 'created_at']) AS basis, unnest([started_at, created_at]) AS instant
          FROM delivery_item_ro) d
    JOIN sku_ro k ON k.id = d.sku_id AND k.deleted_at IS NULL
    WHERE d.biz_partner_id IS NOT NULL AND instant IS NOT NULL
), entries AS (
    SELECT 'shipped' AS sheet, basis, week_start, biz_partner_id, warehouse_id, product_id, sku_id, quantity
    FROM items WHERE is_assembled OR is_component
    UNION ALL
    SELECT 'kits', basis, week_start, biz_partner_id, NULL, NULL, sku_id, quantity FROM items WHERE is_assembled
    UNION ALL
    SELECT 'components', basis, week_start, biz_partner_id, NULL, NULL, sku_id, quantity FROM items WHERE is_component
    UNION ALL
    SELECT 'components', basis, week_start, biz_partner_id, NULL, NULL, bundled_sku_id, items.quantity * b.quantity
    FROM items JOIN bundled_sku_ro b USING (sku_id) WHERE is_assembled
)
SELECT e.* EXCLUDE (quantity), name AS sku_name, sku_code, barcode, manufacturer_id, composition_type,
       sum(quantity)::BIGINT AS quantity
FROM entries e
JOIN sku_ro k ON k.id = e.sku_id AND k.deleted_at IS NULL
GROUP BY ALL
