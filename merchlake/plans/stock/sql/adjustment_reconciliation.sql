-- Adjustments on which the files and the log disagree.
-- uses: adjustment_csv_load, stock_events
WITH booked AS (
    SELECT ref_id, min(sku_id) AS sku_id, sum(delta)::BIGINT AS qty
    FROM stock_events
    WHERE ref_type = 'ADJUSTMENT' AND ref_id IS NOT NULL
    GROUP BY ALL
)
SELECT ref_id AS adjustment_id, sku_id, 'not_reported' AS finding, NULL::BIGINT AS reported_qty, qty AS booked_qty
FROM booked
WHERE ref_id NOT IN (SELECT id FROM adjustment_csv_load)
UNION ALL
SELECT id, coalesce(a.sku_id, b.sku_id), if(status = 'COMPLETED', if(qty IS NULL, 'not_booked', 'differs'), 'not_completed'),
       adjusting_quantity, qty
FROM adjustment_csv_load a
LEFT JOIN booked b ON ref_id = id
WHERE if(status = 'COMPLETED', (qty = adjusting_quantity) IS NOT TRUE, qty IS NOT NULL)
