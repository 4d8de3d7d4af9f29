-- Claims per day, order line and refund currency.
WITH claims AS (
    SELECT *, (updated_at + INTERVAL 9 HOUR)::DATE AS dt, try_strptime(log_date, '%Y%m%d')::DATE AS load_day
    FROM claim_line_ro
), fees AS (
    SELECT id, unnest(delivery_fees) AS fee FROM claims
), per_line AS (
    SELECT dt, order_id, order_line_id, order_bundle_id, refund_currency,
           sum(quantity)::BIGINT AS quantity,
           max((claim_updated_at + INTERVAL 9 HOUR)::DATE) AS claim_dt,
           sum(refund_amount)::DOUBLE AS refund_amount,
           sum(abs(fee.refunded_delivery_fee) + fee.return_delivery_fee)::DOUBLE AS fee_total
    FROM claims c
    LEFT JOIN fees f ON f.id = c.id AND (fee.updated_at + INTERVAL 9 HOUR)::DATE = c.dt
    WHERE type = 'PURCHASED' AND refund_amount IS NOT NULL AND abs(load_day - dt) <= 1
    GROUP BY ALL
)
SELECT * EXCLUDE (fee_total),
       (SELECT sum(refund_amount)
        FROM (SELECT DISTINCT claim_id, c.refund_amount
              FROM claims c
              WHERE c.order_id = p.order_id AND abs(c.load_day - p.dt) <= 1))::DOUBLE AS final_refund_amount,
       fee_total AS total_claim_delivery_fee
FROM per_line p
