-- The true distinct buyers that approx_rolling_buyers estimates.
WITH purchases AS (
    SELECT DISTINCT biz_partner_id, (completed_at + INTERVAL 9 HOUR)::DATE AS sales_day, user_id
    FROM orders_ro o
    JOIN order_line_ro l ON l.order_id = o.id
    WHERE o.status = 'COMPLETED' AND user_id IS NOT NULL AND completed_at IS NOT NULL AND biz_partner_id IS NOT NULL
)
SELECT d.biz_partner_id, d.sales_day,
       count(DISTINCT user_id) FILTER (d.sales_day = p.sales_day) AS buyers_1d,
       count(DISTINCT user_id) FILTER (d.sales_day - p.sales_day < 7) AS buyers_7d,
       count(DISTINCT user_id) AS buyers_28d
FROM (SELECT DISTINCT biz_partner_id, sales_day FROM purchases) d
JOIN purchases p ON p.biz_partner_id = d.biz_partner_id AND d.sales_day - p.sales_day BETWEEN 0 AND 27
GROUP BY ALL
