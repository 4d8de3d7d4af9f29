-- Receipts and refunds per business day and currency.
-- uses: order_fx_rates
WITH entries AS (
    SELECT false AS refund, ref_id AS order_id, amount, requested_currency AS currency, completed_at AS moved_at
    FROM (SELECT DISTINCT * FROM payment_ro)
    WHERE status <> 'REQUESTED'
    UNION ALL
    SELECT true, order_id, refund_amount, refund_currency, claim_updated_at
    FROM (FROM claim_line_ro QUALIFY id = min(id) OVER (PARTITION BY claim_id))
    WHERE status = 'REFUNDED'
),
converted AS (
    SELECT e.*, amount * if(currency = 'KRW', 1, krw_per_unit) AS won
    FROM entries e
    LEFT JOIN order_fx_rates r ON r.order_id = e.order_id AND r.payment_currency = e.currency
    WHERE amount IS NOT NULL AND moved_at IS NOT NULL
)
SELECT (moved_at + INTERVAL 9 HOUR)::DATE AS cash_day, currency,
       count(*) FILTER (NOT refund) AS payment_cnt, sum(if(refund, 0, amount))::DOUBLE AS paid_amount,
       count(*) FILTER (refund) AS refund_cnt, sum(if(refund, amount, 0))::DOUBLE AS refund_amount,
       sum(if(refund, -amount, amount))::DOUBLE AS net_amount,
       coalesce(fsum(won) FILTER (NOT refund), 0) AS paid_krw, coalesce(fsum(won) FILTER (refund), 0) AS refund_krw,
       count(*) FILTER (won IS NULL) AS unconverted_cnt
FROM converted
GROUP BY ALL
