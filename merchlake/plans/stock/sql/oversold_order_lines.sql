-- Sold lines that the stock at that moment could not cover.
-- uses: stock_events, sold_lines
WITH judged AS (
    SELECT id AS order_line_id, sku_id, quantity,
           ((SELECT sum(physical_quantity) FROM stock_ro s WHERE s.sku_id = l.sku_id)
            - (SELECT coalesce(sum(delta), 0) FROM stock_events e
               WHERE e.sku_id = l.sku_id AND e.updated_at > l.created_at))::BIGINT AS stock_at_order
    FROM sold_lines l
    WHERE quantity > 0 AND sku_id NOT IN (SELECT sku_id FROM bundled_sku_ro)
)
SELECT *, quantity - greatest(stock_at_order, 0) AS short_qty FROM judged WHERE quantity > stock_at_order
