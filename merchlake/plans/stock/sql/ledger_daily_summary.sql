-- Daily totals of the verified ledger, carried forward.
-- uses: ledger_chain_report
WITH days AS (
    SELECT event_day, count(DISTINCT sku_id) AS active_sku_cnt,
           sum(COLUMNS('(incoming|adjustment|out_.*)_qty|net_delta'))::BIGINT AS '\0'
    FROM ledger_chain_report
    WHERE bom_type IS DISTINCT FROM 'BOM완제품'
    GROUP BY ALL
), initial AS (
    SELECT arg_min(opening_stock, event_day) AS stock FROM ledger_chain_report WHERE NOT derived GROUP BY sku_id
), closed AS (
    SELECT *, ((SELECT sum(stock) FROM initial) + sum(net_delta) OVER (ORDER BY event_day))::BIGINT AS closing_stock
    FROM days
)
SELECT event_day, active_sku_cnt, closing_stock - net_delta AS opening_stock, COLUMNS('_qty$'), net_delta, closing_stock
FROM closed
