-- Buyers by first week and weeks since.
WITH purchases AS (
    SELECT *, date_trunc('week', completed_at + INTERVAL 9 HOUR)::DATE AS order_week,
           min(order_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM orders_ro
    WHERE status = 'COMPLETED' AND user_id IS NOT NULL AND completed_at IS NOT NULL
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INT AS week_offset, count(DISTINCT user_id) AS buyer_cnt,
       count(*) AS order_cnt, coalesce(sum(base_currency_payment_amount), 0)::DOUBLE AS krw_amount,
       buyer_cnt / (SELECT count(DISTINCT user_id) FROM purchases c WHERE c.cohort_week = p.cohort_week) AS retention
FROM purchases p
GROUP BY 1, 2
