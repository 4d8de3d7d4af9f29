-- The ids in each sheet of the review week's extract.
-- uses: review_week, period_order_chain, adjustment_csv_load
WITH moved AS (
    FROM stock_usage_ro WHERE (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
), items AS (
    FROM warehouse_item_ro WHERE (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
)
SELECT sheet, id FROM period_order_chain
UNION SELECT 'stock_usage', id FROM moved
UNION SELECT 'stock', id FROM stock_ro WHERE (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
UNION SELECT unnest(['incoming_item', 'incoming']), unnest([id, header_id]) FROM items
      WHERE kind = 'INCOMING' AND status = 'COMPLETED' AND (completed_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
UNION SELECT unnest(['outgoing_item', 'outgoing']), unnest([id, header_id]) FROM items
      WHERE kind = 'OUTGOING' AND (updated_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
UNION SELECT unnest(['delivery_item', 'delivery']), unnest([id, delivery_id]) FROM delivery_item_ro
      WHERE (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
        AND outgoing_id IN (SELECT header_id FROM items WHERE kind = 'OUTGOING')
UNION SELECT 'adjustment', id FROM adjustment_csv_load
      WHERE status = 'COMPLETED' AND (updated_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week)
UNION SELECT 'sku', id FROM sku_ro WHERE id IN (SELECT sku_id FROM moved UNION SELECT sku_id FROM bundled_sku_ro)
UNION SELECT 'sku_group', sku_group_id FROM sku_ro WHERE sku_group_id IS NOT NULL
UNION SELECT 'bundled_sku', id FROM bundled_sku_ro
      WHERE sku_id IN (SELECT sku_id FROM moved) OR bundled_sku_id IN (SELECT sku_id FROM moved)
