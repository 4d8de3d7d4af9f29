-- The daily ledger from each day's first and last event.
-- uses: stock_events, mapped_skus
SELECT event_day, sku_id, name AS sku_nm, sku_code, biz_partner_id,
       first(before_quantity ORDER BY e.updated_at, e.id) AS opening_stock,
       sum(COLUMNS('(incoming|adjustment|out_request|out_cancel)_qty|net_delta'))::BIGINT AS '\0',
       last(after_quantity ORDER BY e.updated_at, e.id) AS closing_stock
FROM stock_events e
LEFT JOIN mapped_skus k ON k.id = e.sku_id
GROUP BY ALL
