-- The three upload forms.
-- uses: work_order_sheets
SELECT form, week_start, biz_partner_id, warehouse_id, if(sheet = 'shipped', manufacturer_id, NULL) AS manufacturer_id,
       product_id, sku_id, sku_name, sku_code, barcode, if(sheet = 'shipped', composition_type, NULL) AS composition_type,
       quantity, direction, reason, type
FROM work_order_sheets
JOIN (VALUES ('components', 'adjustment', 'M', 'ETC', NULL),
             ('shipped', 'inbound', NULL, NULL, 'G'),
             ('kits', 'production', NULL, NULL, 'P')) forms(sheet, form, direction, reason, type) USING (sheet)
WHERE basis = 'created_at'
