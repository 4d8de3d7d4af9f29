-- Requested against shipped quantity per SKU.
SELECT sku_id, sum(quantity)::BIGINT AS requested_qty, coalesce(sum(outgoing_quantity), 0)::BIGINT AS shipped_qty,
       requested_qty - shipped_qty AS open_qty,
       coalesce(round_even(1000 * shipped_qty / nullif(requested_qty, 0), 0) / 10, 0) AS fulfilment_pct,
       coalesce(string_agg(DISTINCT status, ' / ' ORDER BY status) FILTER (coalesce(outgoing_quantity, 0) = 0), '')
           AS open_reasons
FROM warehouse_item_ro
WHERE kind = 'OUTGOING'
GROUP BY sku_id
