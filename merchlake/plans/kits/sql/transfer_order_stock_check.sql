-- The component needs of the week under review, against that week's ledger.
-- uses: ledger_period_statement
WITH live AS (
    FROM sku_ro WHERE deleted_at IS NULL
), items AS (
    SELECT i.biz_partner_id, i.sku_id, i.quantity, live.composition_type
    FROM delivery_item_ro i JOIN live ON live.id = i.sku_id
    WHERE i.biz_partner_id IS NOT NULL AND (started_at + INTERVAL 9 HOUR)::DATE BETWEEN '2026-03-23' AND '2026-03-29'
), parts AS (
    SELECT biz_partner_id, b.bundled_sku_id AS sku_id, items.quantity * b.quantity AS quantity
    FROM items JOIN bundled_sku_ro b USING (sku_id)
    WHERE composition_type = 'BOM'
    UNION ALL
    SELECT biz_partner_id, sku_id, quantity FROM items WHERE sku_id IN (SELECT bundled_sku_id FROM bundled_sku_ro)
), needs AS (
    SELECT parts.biz_partner_id, sku_id, live.name AS sku_name, sum(quantity)::BIGINT AS need_qty
    FROM parts JOIN live ON live.id = sku_id
    GROUP BY ALL
)
SELECT needs.*, total_need_qty, opening_stock, incoming_qty, adjustment_qty, out_complete_qty, closing_stock,
       if(opening_stock IS NULL, NULL,
          greatest(total_need_qty - greatest(opening_stock + incoming_qty + adjustment_qty, 0), 0)) AS uncovered_qty
FROM needs
JOIN (SELECT sku_id, sum(need_qty)::BIGINT AS total_need_qty FROM needs GROUP BY sku_id) USING (sku_id)
LEFT JOIN ledger_period_statement USING (sku_id)
