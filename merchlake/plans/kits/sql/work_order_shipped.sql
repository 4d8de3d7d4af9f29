-- Shipped kits and components.
-- uses: work_order_sheets
SELECT week_start, biz_partner_id, warehouse_id, manufacturer_id, product_id, sku_name, sku_code, barcode, sku_id,
       composition_type, quantity
FROM work_order_sheets
WHERE sheet = 'shipped' AND basis = 'started_at'
