-- Each component's kits and outflow in the review week.
-- uses: stock_events, review_week
WITH shipped AS (
    SELECT sku_id, sum(abs(out_complete_qty)) AS gross, abs(sum(out_complete_qty)) AS net
    FROM stock_events
    WHERE event_day IN (FROM review_week)
    GROUP BY ALL
)
SELECT bundled_sku_id AS sku_id, count(DISTINCT b.sku_id) AS kit_cnt, coalesce(gross, 0)::BIGINT AS shipped_qty,
       coalesce(net, 0)::BIGINT AS net_shipped_qty
FROM bundled_sku_ro b
LEFT JOIN shipped ON shipped.sku_id = bundled_sku_id
GROUP BY bundled_sku_id, gross, net
