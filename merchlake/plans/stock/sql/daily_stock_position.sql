-- Every stocked SKU on every day of the log.
-- uses: stock_events
WITH moves AS (
    SELECT sku_id, event_day AS moved_on, sum(delta) AS delta FROM stock_events GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT generate_series(min(moved_on), max(moved_on), INTERVAL 1 DAY) FROM moves))::DATE AS event_day
    FROM (SELECT sku_id, sum(physical_quantity) AS physical FROM stock_ro GROUP BY ALL)
)
SELECT event_day, sku_id, sum(if(moved_on = event_day, delta, 0))::BIGINT AS net_delta,
       (any_value(physical) - sum(if(moved_on > event_day, delta, 0)))::BIGINT AS closing_stock,
       (min(event_day - moved_on) FILTER (moved_on <= event_day))::INT AS idle_days
FROM grid
LEFT JOIN moves USING (sku_id)
GROUP BY ALL
