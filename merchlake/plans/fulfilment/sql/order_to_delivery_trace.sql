-- Where each sold line stands.
-- uses: sold_lines
WITH outgoing AS (
    FROM warehouse_item_ro WHERE kind = 'OUTGOING'
), arrived AS (
    FROM delivery_item_ro WHERE type = 'NORMAL' AND status = 'COMPLETED'
), traced AS (
    SELECT id AS order_line_id, order_id, quantity AS ordered_qty,
           (SELECT coalesce(sum(x.quantity), 0) FROM outgoing x WHERE x.order_line_id = l.id)::BIGINT AS requested_qty,
           (SELECT coalesce(sum(outgoing_quantity), 0) FROM outgoing x WHERE x.order_line_id = l.id)::BIGINT AS shipped_qty,
           (SELECT coalesce(sum(x.quantity), 0) FROM arrived x WHERE x.order_line_id = l.id)::BIGINT AS delivered_qty,
           (SELECT coalesce(sum(x.quantity), 0) FROM claim_line_ro x
            WHERE x.order_line_id = l.id AND x.type = 'PURCHASED')::BIGINT AS claimed_qty,
           (SELECT min(completed_at + INTERVAL 9 HOUR)::DATE FROM arrived x WHERE x.order_line_id = l.id) AS delivered_day
    FROM sold_lines l
)
SELECT *, CASE WHEN delivered_qty > 0 THEN 'delivered' WHEN shipped_qty > 0 THEN 'shipped' WHEN claimed_qty > 0 THEN 'claimed'
               WHEN requested_qty > 0 THEN 'requested' ELSE 'ordered' END AS stage
FROM traced
