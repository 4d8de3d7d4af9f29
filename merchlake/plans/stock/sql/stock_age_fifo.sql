-- Units on hand, assigned to receipts one by one from the newest.
-- uses: stock_events
WITH receipts AS (
    SELECT stock_id, delta, (SELECT max(event_day) FROM stock_events) - event_day AS age,
           sum(delta) OVER (PARTITION BY stock_id ORDER BY updated_at DESC, id DESC) - delta AS newer
    FROM stock_events
    WHERE incoming_qty > 0
), assigned AS (
    SELECT s.id, sku_id, physical_quantity, age,
           if(newer < physical_quantity, least(delta, physical_quantity - newer), 0) AS units
    FROM stock_ro s
    LEFT JOIN receipts ON stock_id = s.id
    WHERE physical_quantity > 0
)
SELECT id AS stock_id, sku_id, physical_quantity AS on_hand_qty, sum(if(age <= 6, units, 0))::BIGINT AS qty_0_6,
       sum(if(age BETWEEN 7 AND 27, units, 0))::BIGINT AS qty_7_27, sum(if(age >= 28, units, 0))::BIGINT AS qty_28_plus,
       (physical_quantity - sum(units))::BIGINT AS qty_unknown
FROM assigned
GROUP BY 1, 2, 3
