-- Completed movements with labels and prices. Prices are whole millionths, so that rounding is exact.
-- uses: stock_events, mapped_skus
WITH labels(event_type, move_type, detail1, detail2) AS (
    VALUES ('INCOMING_COMPLETED', '입고', '구매입고', '가용'),
           ('OUTGOING_COMPLETED', '출고', '판매출고', '가용'),
           ('ADJUSTMENT_COMPLETED', '조정', NULL, NULL)
), moves AS (
    SELECT event_day, sku_id, stock_id, type AS event_type, sum(delta)::BIGINT AS qty,
           max(before_quantity) AS before_quantity, min(after_quantity) AS after_quantity
    FROM stock_events
    GROUP BY ALL
), priced AS (
    SELECT *, if(qty >= 0, '재고조정(플러스)', '재고조정(마이너스)') AS adjusted,
           (try_cast(regexp_extract(price_amount, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(24, 6)) * 1000000)::HUGEINT AS price,
           list_transform([10, 10 * abs(qty), abs(qty), 11 * abs(qty)],
                          lambda elevenths: (sign(price) * ((abs(price) * elevenths + 5500000) // 11000000))::BIGINT) AS won
    FROM moves
    JOIN labels USING (event_type)
    LEFT JOIN mapped_skus ON id = sku_id
)
SELECT event_day, sku_id, stock_id, event_type, barcode, name AS sku_nm, biz_partner_id,
       (SELECT min(m.name) FROM master_ro m WHERE kind = 'partner' AND bizpartnerid = biz_partner_id) AS partner_nm,
       move_type, coalesce(detail1, adjusted) AS detail1, coalesce(detail2, adjusted) AS detail2, qty,
       (SELECT warehouse_id FROM stock_ro s WHERE s.id = stock_id) AS warehouse_id, NULL::TEXT AS transfer_no,
       won[1] AS unit_price, won[2] AS supply_amount, won[3] AS vat, won[4] AS total_amount, before_quantity, after_quantity
FROM priced
