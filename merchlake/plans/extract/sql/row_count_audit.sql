-- Rows per sheet, with the SKU sheets cut to recent live SKUs.
-- uses: review_week, period_extract
WITH skus AS (
    FROM sku_ro
    WHERE deleted_at IS NULL AND (created_at + INTERVAL 9 HOUR)::DATE BETWEEN DATE '2025-11-20' AND DATE '2026-03-29'
      AND id IN (SELECT sku_id FROM stock_usage_ro WHERE (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week))
), ids AS (
    FROM period_extract WHERE sheet NOT IN ('sku', 'sku_group')
    UNION SELECT 'sku', id FROM skus
    UNION SELECT 'sku_group', sku_group_id FROM skus
          WHERE group_deleted_at IS NULL
            AND (group_created_at + INTERVAL 9 HOUR)::DATE BETWEEN DATE '2025-11-20' AND DATE '2026-03-29'
)
SELECT sheet, count(id) AS row_cnt, true AS ok
FROM unnest(['stock_usage', 'stock', 'adjustment', 'sku', 'sku_group', 'bundled_sku', 'incoming', 'incoming_item', 'outgoing',
             'outgoing_item', 'delivery', 'delivery_item', 'order_bundle', 'order_line', 'orders']) sheets(sheet)
LEFT JOIN ids USING (sheet)
GROUP BY sheet
