-- The ledger of availability, running from zero.
-- uses: stock_events
WITH days AS (
    SELECT event_day, s.sku_id, sum(COLUMNS('(incoming|adjustment|out_request|out_cancel)_qty'))::BIGINT AS '\0',
           sum(incoming_qty + adjustment_qty + out_request_qty + out_cancel_qty)::BIGINT AS net_change
    FROM stock_events e
    LEFT JOIN stock_ro s ON s.id = e.stock_id
    GROUP BY ALL
)
SELECT event_day, sku_id, name AS sku_nm, sku_code, barcode,
       coalesce(sum(net_change) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS opening_stock,
       COLUMNS('_qty$'), net_change, (sum(net_change) OVER so_far)::BIGINT AS closing_stock
FROM days
LEFT JOIN sku_ro ON id = sku_id
WINDOW so_far AS (PARTITION BY sku_id ORDER BY event_day)
