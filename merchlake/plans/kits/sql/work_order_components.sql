-- Components needed.
-- uses: work_order_sheets
SELECT week_start, biz_partner_id, sku_code, sku_name, barcode, sku_id, quantity
FROM work_order_sheets
WHERE sheet = 'components' AND basis = 'started_at'
