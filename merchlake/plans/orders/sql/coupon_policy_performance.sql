-- Reach and cost of each coupon policy.
-- uses: sold_lines
WITH per_line AS (
    SELECT c.coupon_policy_id, id, order_id, base_currency_amount, len(coupons) AS entries, count(*) AS uses,
           sum(c.base_currency_applied_discount_amount) AS discount
    FROM (SELECT *, unnest(coupons) AS c FROM sold_lines)
    GROUP BY ALL
)
SELECT coupon_policy_id, sum(uses)::BIGINT AS use_cnt, count(*) AS line_cnt, count(DISTINCT order_id) AS order_cnt,
       count(DISTINCT user_id) AS buyer_cnt, count(*) FILTER (entries > 1) AS stacked_line_cnt,
       coalesce(sum(discount), 0)::DOUBLE AS discount_amount, coalesce(sum(base_currency_amount), 0)::DOUBLE AS line_amount,
       discount_amount / nullif(line_amount, 0) AS discount_share
FROM per_line l
LEFT JOIN orders_ro o ON o.id = l.order_id
GROUP BY coupon_policy_id
