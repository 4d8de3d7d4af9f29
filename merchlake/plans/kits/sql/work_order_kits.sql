-- Kits to assemble.
-- uses: work_order_sheets
SELECT week_start, biz_partner_id, sku_name, sku_code, barcode, sku_id, quantity
FROM work_order_sheets
WHERE sheet = 'kits' AND basis = 'started_at'
