-- One row per line, coupon and Korean coupon name.
WITH applied AS (
    SELECT id, unnest(coupons) AS c FROM order_line_ro
), named AS (
    SELECT *, unnest(json_extract(try_cast(c.i18n AS JSON), '$.results[0].lang[*]')) AS name FROM applied
)
SELECT id AS order_line_id, c.coupon_policy_id,
       MAP {'FIXED_AMOUNT_DISCOUNT': 'AMT', 'FIXED_RATE_DISCOUNT': 'RATE'}[c.benefit_type] AS coupon_discount_type,
       MAP {'PRODUCT_COUPON': 'PRODUCT', 'CHECKOUT_COUPON': 'CHECKOUT'}[c.coupon_type] AS coupon_scope_type,
       round(c.base_currency_applied_discount_amount)::DOUBLE AS real_discount_amount,
       round(c.discount_amount)::DOUBLE AS coupon_discount_amount,
       round(c.discount_rate)::DOUBLE AS coupon_discount_rate,
       round(c.max_discount_amount)::DOUBLE AS max_discount_amount,
       round(c.min_applicable_price)::DOUBLE AS min_applicable_price,
       (name ->> 'text') AS coupon_name
FROM named
WHERE (name ->> 'type') = 'KO'
