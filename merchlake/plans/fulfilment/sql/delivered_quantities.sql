-- Units per SKU in completed deliveries.
SELECT sku_id, sum(quantity)::BIGINT AS delivered_qty FROM delivery_item_ro WHERE status = 'COMPLETED' GROUP BY ALL
