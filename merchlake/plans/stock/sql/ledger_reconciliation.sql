-- Rows of the verified ledger that do not add up.
-- uses: ledger_chain_report
SELECT event_day, sku_id, opening_stock, net_delta, opening_stock + net_delta AS computed_closing, closing_stock
FROM ledger_chain_report
WHERE bom_type IS DISTINCT FROM 'BOM완제품' AND computed_closing <> closing_stock
