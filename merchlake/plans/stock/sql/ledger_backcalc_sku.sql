-- The daily ledger per SKU, calculated back from the snapshot.
-- uses: stock_events, mapped_skus
WITH days AS (
    SELECT event_day, sku_id, sum(COLUMNS('.*_qty|net_delta'))::BIGINT AS '\0' FROM stock_events GROUP BY ALL
), closed AS (
    SELECT *, ((SELECT sum(physical_quantity) FROM stock_ro s WHERE s.sku_id = d.sku_id)
               - (SELECT coalesce(sum(delta), 0) FROM stock_events e
                  WHERE e.sku_id = d.sku_id AND e.event_day > d.event_day))::BIGINT AS closing_stock,
           sku_id IN (SELECT sku_id FROM bundled_sku_ro) AS is_kit,
           sku_id IN (SELECT bundled_sku_id FROM bundled_sku_ro) AS is_component
    FROM days d
)
SELECT event_day, sku_id, name AS sku_nm, sku_code, biz_partner_id, composition_type,
       if(is_kit, 'BOM완제품', if(is_component, 'BOM구성요소', 'SINGLE')) AS bom_type,
       closing_stock - net_delta AS opening_stock, COLUMNS('_qty$'), net_delta, closing_stock,
       if(is_component, (SELECT sum(abs(out_complete_qty)) FROM stock_events e WHERE e.sku_id = c.sku_id), 0)::BIGINT
           AS bom_req_qty
FROM closed c
LEFT JOIN mapped_skus k ON k.id = c.sku_id
WHERE closing_stock IS NOT NULL
