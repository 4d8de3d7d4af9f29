-- The verified ledger, with inferred kit sales as derived rows.
-- uses: stock_events, stock_chain_balances, kit_sales_backout, sku_directory
WITH moved AS (
    SELECT updated_at::DATE AS event_day, sku_id, sum(COLUMNS('.*_qty|net_delta'))::BIGINT AS '\0'
    FROM stock_events
    GROUP BY 1, 2
), balances AS (
    SELECT event_day, sku_id, sum(COLUMNS('.*_stock'))::BIGINT AS '\0' FROM stock_chain_balances GROUP BY ALL
)
SELECT event_day, sku_id, false AS derived, sku_nm, sku_code, biz_partner_id, composition_type, bom_type, opening_stock,
       COLUMNS('_qty$'), net_delta, closing_stock,
       (SELECT coalesce(sum(quantity), 0) FROM delivery_item_ro d
        WHERE d.sku_id = m.sku_id AND status = 'COMPLETED')::BIGINT AS delivered_qty,
       if(m.sku_id IN (SELECT bundled_sku_id FROM bundled_sku_ro),
          (SELECT abs(sum(out_complete_qty)) FROM stock_events e WHERE e.sku_id = m.sku_id), 0)::BIGINT AS bom_req_qty
FROM moved m
JOIN balances USING (event_day, sku_id)
LEFT JOIN sku_directory USING (sku_id)
UNION ALL
SELECT event_day, sku_id, true, if(name_source = 'master', sku_nm, NULL), sku_code, biz_partner_id, composition_type,
       'BOM완제품', 0, 0, 0, -kit_sales, 0, 0, -kit_sales, 0, 0, 0
FROM kit_sales_backout
LEFT JOIN sku_directory USING (sku_id)
