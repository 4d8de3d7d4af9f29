-- The running ledger, computed at once.
-- uses: stock_events
SELECT event_day, sku_id, count(*) AS event_cnt, sum(delta)::BIGINT AS net_delta,
       (sum(sum(delta)) OVER (PARTITION BY sku_id ORDER BY event_day))::BIGINT AS running_delta
FROM stock_events
GROUP BY event_day, sku_id
