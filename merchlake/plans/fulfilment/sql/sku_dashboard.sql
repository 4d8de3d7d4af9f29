-- One row per live SKU.
-- uses: sku_directory, sku_fulfilment, stock_events
WITH facts AS (
    SELECT sku_id, physical_quantity AS physical_qty, available_quantity AS available_qty, reserved_quantity AS reserved_qty
    FROM stock_ro
    UNION ALL BY NAME SELECT sku_id, requested_qty, shipped_qty, open_qty FROM sku_fulfilment
    UNION ALL BY NAME SELECT sku_id, incoming_qty, out_complete_qty, adjustment_qty FROM stock_events
    UNION ALL BY NAME SELECT sku_id, quantity AS order_qty, base_currency_amount AS won FROM order_line_ro
    UNION ALL BY NAME SELECT sku_id, quantity AS delivered_qty FROM delivery_item_ro WHERE status = 'COMPLETED'
), totals AS (
    SELECT k.id AS sku_id, coalesce(sum(COLUMNS('.*_qty')), 0)::BIGINT AS '\0',
           round_even(coalesce(sum(won), 0)::DOUBLE, 0)::BIGINT AS order_amount
    FROM sku_ro k
    LEFT JOIN facts ON facts.sku_id = k.id
    WHERE k.deleted_at IS NULL
    GROUP BY k.id
)
SELECT sku_id, if(name_source = 'master', sku_nm, NULL) AS sku_nm, sku_code, biz_partner_id, composition_type, bom_type,
       CASE WHEN t.open_qty > greatest(available_qty, 0) THEN '⚠️ 재고부족' WHEN t.open_qty > 0 THEN '🔴 미처리'
            WHEN t.requested_qty > 0 THEN '✅ 이행완료' ELSE '' END AS flag,
       physical_qty, available_qty, reserved_qty, t.requested_qty, t.shipped_qty, t.open_qty,
       coalesce(fulfilment_pct, 0) AS fulfilment_pct, coalesce(open_reasons, '') AS open_reasons,
       incoming_qty, out_complete_qty, adjustment_qty, order_qty, order_amount, delivered_qty,
       if(sku_id IN (SELECT bundled_sku_id FROM bundled_sku_ro), abs(out_complete_qty), 0) AS bom_req_qty
FROM totals t
JOIN sku_directory USING (sku_id)
LEFT JOIN sku_fulfilment USING (sku_id)
