-- The daily ledger per partner, calculated back from the snapshot.
-- uses: stock_events, mapped_skus
WITH days AS (
    SELECT event_day, biz_partner_id, count(DISTINCT sku_id) AS active_sku_cnt,
           sum(COLUMNS('.*_qty|net_delta'))::BIGINT AS '\0'
    FROM stock_events e
    JOIN mapped_skus k ON k.id = e.sku_id
    GROUP BY ALL
), closed AS (
    SELECT *, ((SELECT sum(physical_quantity) FROM stock_ro s JOIN mapped_skus k ON k.id = s.sku_id
                WHERE k.biz_partner_id = d.biz_partner_id)
               - (SELECT coalesce(sum(net_delta), 0) FROM days later
                  WHERE later.biz_partner_id = d.biz_partner_id AND later.event_day > d.event_day))::BIGINT AS closing_stock
    FROM days d
)
SELECT event_day, biz_partner_id, active_sku_cnt, closing_stock - net_delta AS opening_stock, COLUMNS('_qty$'),
       net_delta, closing_stock
FROM closed
WHERE closing_stock IS NOT NULL
