-- Events that do not follow from the one before, or from their own delta.
-- uses: stock_events
SELECT id, stock_id, sku_id, lag(id) OVER in_order AS previous_id,
       coalesce(before_quantity - lag(after_quantity) OVER in_order, 0) AS chain_gap,
       after_quantity - before_quantity - delta AS delta_gap
FROM stock_events
WINDOW in_order AS (PARTITION BY stock_id ORDER BY updated_at, id)
QUALIFY chain_gap <> 0 OR delta_gap <> 0
