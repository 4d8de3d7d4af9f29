-- Orders with several payments that went through.
SELECT p.ref_id AS order_id, o.user_id, count(*) AS payment_cnt, min(p.completed_at) AS first_paid_at,
       max(p.completed_at) AS last_paid_at, payment_currency,
       if(count(amount + payment_amount) FILTER (requested_currency = payment_currency) = count(*),
          greatest(sum(amount) - coalesce(sum(canceled_amount), 0) - any_value(payment_amount), 0), NULL)::DOUBLE AS surplus
FROM (SELECT DISTINCT * FROM payment_ro WHERE status <> 'REQUESTED') p
LEFT JOIN orders_ro o ON o.id = p.ref_id
GROUP BY p.ref_id, o.user_id, payment_currency
HAVING count(*) > 1
