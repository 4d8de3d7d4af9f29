-- Claimed share of each product's weekly sales.
-- uses: sold_lines
WITH lines AS (
    SELECT l.id, l.product_id, l.sales_day, l.quantity, count(c.id) AS claims,
           sum(if(claim_type = 'CANCEL', c.quantity, 0)) AS cancelled,
           sum(if(claim_type = 'RETURN', c.quantity, 0)) AS returned,
           sum(if(claim_type = 'EXCHANGE', c.quantity, 0)) AS exchanged
    FROM sold_lines l
    LEFT JOIN claim_line_ro c ON c.order_line_id = l.id AND c.type = 'PURCHASED'
    GROUP BY ALL
)
SELECT product_id, date_trunc('week', sales_day)::DATE AS week_start, count(*) AS line_cnt,
       sum(quantity)::BIGINT AS sold_qty, count(*) FILTER (claims > 0) AS claimed_line_cnt,
       sum(cancelled)::BIGINT AS cancel_qty, sum(returned)::BIGINT AS return_qty, sum(exchanged)::BIGINT AS exchange_qty,
       sum(cancelled + returned + exchanged) / nullif(sum(quantity), 0) AS claim_rate
FROM lines
GROUP BY ALL
