-- Kit sales implied by components that belong to one kit.
-- uses: stock_events
WITH outflows AS (
    SELECT updated_at::DATE AS event_day, sku_id AS bundled_sku_id, abs(sum(delta)) AS units
    FROM stock_events
    WHERE type = 'OUTGOING_COMPLETED'
    GROUP BY 1, 2
)
SELECT event_day, sku_id, max(round_even(units / quantity, 0))::BIGINT AS kit_sales
FROM outflows
JOIN bundled_sku_ro USING (bundled_sku_id)
WHERE quantity > 0
  AND bundled_sku_id IN (SELECT bundled_sku_id FROM bundled_sku_ro GROUP BY ALL HAVING count(DISTINCT sku_id) = 1)
GROUP BY ALL
