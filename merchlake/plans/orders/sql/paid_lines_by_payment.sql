-- Paid order lines, with the id of the payment that each row comes from.
-- uses: order_products, artist_partner_names, order_fx_rates
SELECT pay.id AS payment_id, pr.dt AS completed_dt, l.order_id, l.id AS order_line_id, l.order_bundle_id,
       l.order_product_id, l.product_item_id, l.sku_id, pay.user_id, pay.member_key,
       pay.requested_currency AS currency, pay.amount::DOUBLE AS amount,
       o.base_currency_payment_amount::DOUBLE AS krw_amount, fx.exchange_rate, l.option_name, l.product_item_type,
       l.quantity, l.amount::DOUBLE AS line_amount, l.base_currency_amount::DOUBLE AS line_krw_amount,
       l.delivery_fee::DOUBLE AS delivery_fee, l.base_currency_delivery_fee::DOUBLE AS krw_delivery_fee,
       l.receiver_country, there.name AS receiver_country_nm, l.receiving_type, pay.user_country AS join_country,
       home.name AS join_country_nm, pr.product_id, pr.product_name, pr.product_type, pr.partner_id, n.partner_nm,
       pr.artist_id, n.artist_name, pr.mall_id, pr.mall_name, pr.project_id, pr.project_name, pr.bm_type, pr.bm_type_nm
FROM (SELECT DISTINCT * FROM payment_ro WHERE status <> 'REQUESTED') pay
JOIN orders_ro o ON o.id = pay.ref_id AND o.status = 'COMPLETED'
JOIN order_fx_rates fx ON fx.order_id = o.id
JOIN order_line_ro l ON l.order_id = o.id
JOIN order_products pr ON pr.order_product_id = l.order_product_id
LEFT JOIN artist_partner_names n ON n.partner_id = pr.partner_id AND n.artist_id = pr.artist_id
LEFT JOIN master_ro home ON home.kind = 'country' AND home.code = pay.user_country
LEFT JOIN master_ro there ON there.kind = 'country' AND there.code = l.receiver_country
WHERE (pay.completed_at + INTERVAL 9 HOUR)::DATE = pr.dt AND abs(try_strptime(pay.log_date, '%Y%m%d')::DATE - pr.dt) <= 1
  AND (o.completed_at + INTERVAL 9 HOUR)::DATE = pr.dt AND abs(try_strptime(o.log_date, '%Y%m%d')::DATE - pr.dt) <= 1
  AND (l.created_at + INTERVAL 9 HOUR)::DATE = pr.dt AND abs(try_strptime(l.log_date, '%Y%m%d')::DATE - pr.dt) <= 1
