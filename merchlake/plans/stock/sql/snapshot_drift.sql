-- Stocks whose snapshot and last logged balance disagree.
WITH latest AS (
    FROM stock_usage_ro QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY updated_at DESC, id DESC) = 1
)
SELECT coalesce(s.id, e.stock_id) AS stock_id, coalesce(s.sku_id, e.sku_id) AS sku_id,
       if(s.id IS NULL, 'no_snapshot', if(e.id IS NULL, 'no_events', 'differs')) AS finding,
       physical_quantity AS snapshot_qty, after_quantity AS logged_qty, physical_quantity - after_quantity AS drift
FROM stock_ro s
FULL JOIN latest e ON e.stock_id = s.id
WHERE s.id IS NULL OR physical_quantity <> coalesce(after_quantity, 0)
