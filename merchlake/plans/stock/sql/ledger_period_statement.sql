-- Every stocked SKU's statement for the review week.
-- uses: stock_events
WITH inside AS (
    SELECT s.sku_id, s.physical, coalesce(sum(COLUMNS('.*_qty|net_delta')), 0)::BIGINT AS '\0'
    FROM (SELECT sku_id, sum(physical_quantity) AS physical FROM stock_ro GROUP BY ALL) s
    LEFT JOIN stock_events e ON e.sku_id = s.sku_id AND event_day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
    GROUP BY ALL
), closed AS (
    SELECT *, (physical - (SELECT coalesce(sum(delta), 0) FROM stock_events e
                           WHERE e.sku_id = i.sku_id AND event_day > DATE '2026-03-29'))::BIGINT AS closing_stock
    FROM inside i
)
SELECT sku_id, closing_stock - net_delta AS opening_stock, COLUMNS('_qty$'), net_delta, closing_stock FROM closed
