-- The three closing stocks, compared.
-- uses: ledger_backcalc_sku, ledger_first_last, chain_balances_by_zone
WITH chained AS (
    SELECT event_day, sku_id, sum(closing_stock) AS closing_stock FROM chain_balances_by_zone WHERE shift = 9 GROUP BY ALL
)
SELECT event_day, multi_stock, count(*) AS sku_cnt,
       count(*) FILTER (l.closing_stock <> b.closing_stock) AS last_differs_cnt,
       count(*) FILTER (c.closing_stock <> b.closing_stock) AS chain_differs_cnt,
       sum(abs(l.closing_stock - b.closing_stock))::BIGINT AS last_abs_gap,
       sum(abs(c.closing_stock - b.closing_stock))::BIGINT AS chain_abs_gap
FROM ledger_backcalc_sku b
JOIN ledger_first_last l USING (event_day, sku_id)
JOIN chained c USING (event_day, sku_id)
JOIN (SELECT sku_id, count(*) > 1 AS multi_stock FROM stock_ro GROUP BY ALL) USING (sku_id)
GROUP BY ALL
