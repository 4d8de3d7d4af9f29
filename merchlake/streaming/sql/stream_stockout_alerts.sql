-- The events that emptied a stock.
SELECT DISTINCT e.id AS event_id, e.updated_at AS event_at, stock_id, e.sku_id, after_quantity,
       if(after_quantity < 0, 'oversold', 'empty') AS severity, sku_code, biz_partner_id, warehouse_id
FROM stock_usage_ro e
LEFT JOIN sku_ro k ON k.id = e.sku_id
LEFT JOIN stock_ro s ON s.id = e.stock_id
WHERE before_quantity > 0 AND after_quantity <= 0 AND k.deleted_at IS NULL
