-- Null and dangling foreign keys.
WITH relations(relation, keys, targets) AS (
    SELECT 'stock_usage_ro.sku_id', list(sku_id), (SELECT list(id) FROM sku_ro) FROM stock_usage_ro
    UNION ALL SELECT 'stock_ro.sku_id', list(sku_id), (SELECT list(id) FROM sku_ro) FROM stock_ro
    UNION ALL SELECT 'bundled_sku_ro.bundled_sku_id', list(bundled_sku_id), (SELECT list(id) FROM sku_ro) FROM bundled_sku_ro
    UNION ALL SELECT 'order_line_ro.sku_id', list(sku_id), (SELECT list(id) FROM sku_ro) FROM order_line_ro
    UNION ALL SELECT 'stock_usage_ro.stock_id', list(stock_id), (SELECT list(id) FROM stock_ro) FROM stock_usage_ro
    UNION ALL SELECT 'payment_ro.ref_id', list(ref_id), (SELECT list(id) FROM orders_ro) FROM payment_ro
    UNION ALL SELECT 'order_line_ro.order_id', list(order_id), (SELECT list(id) FROM orders_ro) FROM order_line_ro
    UNION ALL SELECT 'claim_line_ro.order_line_id', list(order_line_id), (SELECT list(id) FROM order_line_ro)
              FROM claim_line_ro
    UNION ALL SELECT 'delivery_item_ro.order_line_id', list(order_line_id), (SELECT list(id) FROM order_line_ro)
              FROM delivery_item_ro
    UNION ALL SELECT 'delivery_item_ro.outgoing_id', list(outgoing_id), (SELECT list(header_id) FROM warehouse_item_ro)
              FROM delivery_item_ro
), orphans AS (
    FROM (SELECT relation, unnest(keys) AS key FROM relations)
    ANTI JOIN (SELECT relation, unnest(targets) AS key FROM relations) USING (relation, key)
)
SELECT relation, coalesce(len(keys), 0) AS row_cnt, coalesce(len(keys) - list_count(keys), 0) AS null_cnt,
       (SELECT count(key) FROM orphans o WHERE o.relation = r.relation) AS orphan_cnt,
       (SELECT count(DISTINCT key) FROM orphans o WHERE o.relation = r.relation) AS orphan_key_cnt
FROM relations r
