-- The first test of the mart that each payment fails.
-- uses: order_products
WITH lines AS (
    SELECT order_id, order_product_id, (created_at + INTERVAL 9 HOUR)::DATE AS dt
    FROM order_line_ro
    WHERE abs(try_strptime(log_date, '%Y%m%d')::DATE - dt) <= 1
), payments AS (
    SELECT DISTINCT *, (completed_at + INTERVAL 9 HOUR)::DATE AS paid_on FROM payment_ro WHERE status <> 'REQUESTED'
), judged AS (
    SELECT p.id AS payment_id, p.ref_id AS order_id,
           CASE WHEN paid_on IS NULL THEN 'NO_COMPLETION_TIME'
                WHEN coalesce(abs(try_strptime(p.log_date, '%Y%m%d')::DATE - paid_on) > 1, true) THEN 'PAYMENT_LOAD_DAY'
                WHEN o.id IS NULL THEN 'NO_ORDER'
                WHEN o.status IS DISTINCT FROM 'COMPLETED' THEN 'ORDER_NOT_COMPLETED'
                WHEN (o.completed_at + INTERVAL 9 HOUR)::DATE IS DISTINCT FROM paid_on THEN 'ORDER_OTHER_DAY'
                WHEN coalesce(abs(try_strptime(o.log_date, '%Y%m%d')::DATE - paid_on) > 1, true) THEN 'ORDER_LOAD_DAY'
                WHEN NOT EXISTS (FROM lines l WHERE l.order_id = o.id AND l.dt = paid_on) THEN 'NO_LINE_THAT_DAY'
                WHEN NOT EXISTS (FROM lines l JOIN order_products USING (order_product_id, dt)
                                 WHERE l.order_id = o.id AND l.dt = paid_on) THEN 'PRODUCT_EXCLUDED'
           END AS reason,
           p.amount::DOUBLE AS amount, p.requested_currency AS currency
    FROM payments p
    LEFT JOIN orders_ro o ON o.id = p.ref_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
