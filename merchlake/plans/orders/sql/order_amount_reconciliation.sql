-- Completed orders whose amount is not lines plus fees minus coupons.
WITH parts AS (
    SELECT id AS order_id, coalesce(base_currency_payment_amount, 0) AS order_amount,
           coalesce((SELECT sum(base_currency_amount) FROM order_line_ro l WHERE l.order_id = o.id), 0) AS line_amount,
           coalesce((SELECT sum(fee)
                     FROM (SELECT max(base_currency_delivery_fee) AS fee
                           FROM order_line_ro l WHERE l.order_id = o.id GROUP BY order_bundle_id)), 0) AS fee_amount,
           coalesce((SELECT sum(c.base_currency_applied_discount_amount)
                     FROM (SELECT order_id, unnest(coupons) AS c FROM order_line_ro) l
                     WHERE l.order_id = o.id), 0) AS discount_amount
    FROM orders_ro o
    WHERE status = 'COMPLETED'
)
SELECT order_id, COLUMNS(* EXCLUDE (order_id))::DOUBLE AS '\0'
FROM (SELECT *, order_amount - line_amount - fee_amount + discount_amount AS gap FROM parts)
WHERE gap <> 0
