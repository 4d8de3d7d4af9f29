-- Paid lines with claims, coupons and ranks.
-- uses: paid_lines_by_payment, claim_rollup, coupon_discounts
WITH joined AS (
    SELECT p.*, k.* EXCLUDE (order_line_id), c.claim_dt, c.refund_amount, c.final_refund_amount,
           c.total_claim_delivery_fee AS claim_fee, (c.dt IS NOT NULL)::INT AS cancel_yn,
           coalesce(c.quantity, 0) AS cancel_quantity,
           if(c.refund_currency = 'KRW', 1,
              try_cast(exchange_rate AS DECIMAL(20, 10)) * if(c.refund_currency = 'JPY', 0.01, 1.00)) AS to_won
    FROM paid_lines_by_payment p
    LEFT JOIN claim_rollup c ON c.order_line_id = p.order_line_id AND c.dt = p.completed_dt
    LEFT JOIN coupon_discounts k ON k.order_line_id = p.order_line_id
), ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY order_line_id, partner_id NULLS LAST, product_name NULLS LAST, artist_name NULLS LAST, payment_id,
                 partner_nm NULLS FIRST, artist_id NULLS FIRST, mall_id NULLS FIRST, mall_name, product_id NULLS FIRST,
                 product_type, project_id, bm_type, bm_type_nm NULLS FIRST, join_country_nm NULLS FIRST,
                 receiver_country_nm NULLS FIRST, claim_dt, refund_amount, cancel_quantity, coupon_policy_id NULLS FIRST,
                 coupon_discount_type NULLS FIRST, coupon_scope_type NULLS FIRST, real_discount_amount NULLS FIRST,
                 coupon_discount_amount NULLS FIRST, coupon_discount_rate NULLS FIRST, max_discount_amount NULLS FIRST,
                 min_applicable_price NULLS FIRST, coupon_name NULLS FIRST) AS place
    FROM joined
)
SELECT completed_dt::TEXT AS completed_dt, claim_dt::TEXT AS claim_dt, cancel_yn, user_id::TEXT AS user_id, member_key,
       order_id::TEXT AS order_id, order_line_id::TEXT AS order_line_id, order_bundle_id::TEXT AS order_bundle_id,
       order_product_id::TEXT AS order_product_id, product_item_id::TEXT AS product_item_id, sku_id::TEXT AS sku_id,
       product_id::TEXT AS product_id, product_name, option_name, product_item_type, krw_amount, quantity,
       line_krw_amount, krw_delivery_fee, round(line_krw_amount / nullif(quantity, 0)) AS unit_price,
       (max(final_refund_amount::DECIMAL(15, 2) * to_won) OVER of_order)::TEXT::DOUBLE AS refund_krw_amount,
       (max(claim_fee::DECIMAL(15, 2) * to_won) OVER of_order)::TEXT::DOUBLE AS total_claim_delivery_fee,
       refund_amount, cancel_quantity, currency, amount, line_amount, delivery_fee, exchange_rate,
       project_id::TEXT AS project_id, project_name, bm_type, bm_type_nm, receiver_country, receiver_country_nm,
       receiving_type, product_type, partner_id, partner_nm, artist_id::TEXT AS artist_id, artist_name,
       mall_id::TEXT AS mall_id, mall_name, join_country, join_country_nm, coupon_policy_id::TEXT AS coupon_policy_id,
       coupon_discount_type, coupon_scope_type, real_discount_amount, coupon_discount_amount, coupon_discount_rate,
       max_discount_amount, min_applicable_price, coupon_name,
       (row_number() OVER (of_order ORDER BY place))::INT AS amt_rk,
       (row_number() OVER (PARTITION BY o.completed_dt, o.order_bundle_id ORDER BY place))::INT AS delivery_rk,
       (row_number() OVER (PARTITION BY o.order_id, cancel_yn ORDER BY place))::INT AS net_amt_rk,
       (row_number() OVER (PARTITION BY o.completed_dt, o.order_bundle_id, cancel_yn ORDER BY place))::INT AS net_delivery_rk
FROM ordered o
WINDOW of_order AS (PARTITION BY o.order_id)
