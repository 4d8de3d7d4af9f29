-- Daily movements per SKU, once all events have arrived.
-- uses: stock_events
SELECT event_day, sku_id, count(*) AS event_cnt, sum(COLUMNS('.*_qty|net_delta'))::BIGINT AS '\0'
FROM stock_events
GROUP BY ALL
