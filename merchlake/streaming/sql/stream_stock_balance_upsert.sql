-- Each stock's last balance.
SELECT stock_id, sku_id, after_quantity AS balance, id AS last_event_id, updated_at AS last_event_at
FROM stock_usage_ro
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, id DESC) = 1
