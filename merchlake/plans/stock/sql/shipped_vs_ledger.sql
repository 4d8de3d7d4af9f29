-- Warehouse shipments, with kits opened, against booked outflow.
-- uses: stock_events
WITH skus AS (
    SELECT sku_id FROM warehouse_item_ro UNION SELECT sku_id FROM stock_events UNION SELECT bundled_sku_id FROM bundled_sku_ro
), flows AS (
    SELECT sku_id,
           (SELECT coalesce(sum(outgoing_quantity), 0) FROM warehouse_item_ro w
            WHERE kind = 'OUTGOING' AND w.sku_id = s.sku_id)::BIGINT AS shipped_qty,
           (SELECT coalesce(-sum(out_complete_qty), 0) FROM stock_events e WHERE e.sku_id = s.sku_id)::BIGINT AS booked_qty
    FROM skus s
), opened AS (
    SELECT *, (SELECT coalesce(sum(b.quantity * greatest(k.shipped_qty - k.booked_qty, 0)), 0)
               FROM bundled_sku_ro b JOIN flows k USING (sku_id)
               WHERE b.bundled_sku_id = f.sku_id)::BIGINT AS via_kit_qty
    FROM flows f
    WHERE sku_id NOT IN (SELECT sku_id FROM bundled_sku_ro)
)
SELECT sku_id, shipped_qty, via_kit_qty, booked_qty, booked_qty - shipped_qty - via_kit_qty AS gap
FROM opened
WHERE [shipped_qty, via_kit_qty, booked_qty] <> [0, 0, 0]
