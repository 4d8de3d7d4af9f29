-- Daily gross and net figures, once for all partners and once for all but partner 6.
-- Amounts are whole millionths of a won, so that ratios can be rounded exactly.
-- uses: order_mart
WITH exact AS (
    SELECT completed_dt, user_id, order_id, order_line_id, partner_id, quantity, cancel_quantity, cancel_yn,
           COLUMNS('_rk$'), coalesce(round(refund_krw_amount), 0)::HUGEINT * 1000000 AS refund,
           (coalesce(COLUMNS('^(krw_|line_krw|real_discount|total_claim).*'), 0)::DECIMAL(24, 6) * 1000000)::HUGEINT AS '\0'
    FROM order_mart
), measured AS (
    SELECT scope, net, completed_dt,
           count(DISTINCT user_id) FILTER (counted) AS user_cnt,
           count(DISTINCT order_id) FILTER (counted) AS ord_cnt,
           count(DISTINCT order_line_id) FILTER (counted) AS ord_prd_cnt,
           sum(quantity - if(net, cancel_quantity, 0))::BIGINT AS quantity,
           sum(if(counted AND if(net, net_amt_rk, amt_rk) = 1, krw_amount - if(net, refund, 0), 0)) AS by_orders,
           sum(if(counted AND if(net, net_delivery_rk, delivery_rk) = 1,
                  krw_delivery_fee + if(net, total_claim_delivery_fee, 0), 0)) AS fees,
           sum(if(counted, real_discount_amount, 0)) AS coupons,
           sum(if(counted, line_krw_amount, 0)) + fees AS listed,
           if(scope = 'all', by_orders, listed - coupons) AS paid
    FROM (SELECT *, NOT net OR cancel_yn = 0 AS counted
          FROM (SELECT *, unnest(['all', 'all', 'others', 'others']) AS scope, unnest([false, true, false, true]) AS net
                FROM exact))
    WHERE scope = 'all' OR partner_id <> 6
    GROUP BY scope, net, completed_dt
), figures AS (
    SELECT scope, net, completed_dt, user_cnt, ord_cnt, ord_prd_cnt, quantity, paid / 1e6 AS pay_amt, fees / 1e6 AS fee,
           coupons / 1e6 AS discount, listed / 1e6 AS list_amt, printf('%.1f%%', ratio[1] / 10) AS fee_share,
           printf('%.1f%%', ratio[2] / 10) AS discount_share, ratio[3] / 10 AS orders_per_user,
           ratio[4] / 100 AS lines_per_order, ratio[5]::BIGINT AS amt_per_order, ratio[6]::BIGINT AS amt_per_user
    FROM (SELECT *, list_transform(
              [[fees * 1000, paid], [coupons * 1000, listed], [ord_cnt * 10, user_cnt], [ord_prd_cnt * 100, ord_cnt],
               [paid, ord_cnt * 1000000], [paid, user_cnt * 1000000]],
              lambda r: sign(r[1] * r[2]) * ((2 * abs(r[1]) + abs(r[2])) // nullif(2 * abs(r[2]), 0))) AS ratio
          FROM measured)
)
SELECT *
FROM (SELECT * EXCLUDE (net) FROM figures WHERE NOT net)
JOIN (SELECT scope, completed_dt, COLUMNS(* EXCLUDE (scope, net, completed_dt)) AS 'net_\0' FROM figures WHERE net)
USING (scope, completed_dt)
