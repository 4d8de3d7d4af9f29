-- Paid orders per business hour and currency.
SELECT date_trunc('hour', completed_at + INTERVAL 9 HOUR) AS hour_start, payment_currency, count(*) AS order_cnt,
       count(DISTINCT user_id) AS buyer_cnt, coalesce(sum(base_currency_payment_amount), 0)::DOUBLE AS krw_amount
FROM orders_ro o
WHERE status = 'COMPLETED'
  AND EXISTS (FROM payment_ro p
              WHERE p.ref_id = o.id AND p.status <> 'REQUESTED' AND abs(epoch(p.completed_at - o.completed_at)) <= 600)
GROUP BY ALL
