-- The bundles, lines and orders behind the review week's outgoing orders.
-- uses: review_week
WITH lines AS (
    FROM order_line_ro
    WHERE order_bundle_id IN (
        SELECT try_cast(regexp_extract(trim(ref_id), '^[+-]?\d+$') AS BIGINT)
        FROM warehouse_item_ro
        WHERE kind = 'OUTGOING' AND ref_type = 'ORDER_BUNDLE' AND (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week))
)
SELECT unnest(['order_line', 'order_bundle']) AS sheet, unnest([id, order_bundle_id]) AS id
FROM lines
WHERE (created_at + INTERVAL 9 HOUR)::DATE IN (FROM review_week) AND log_date BETWEEN '20260322' AND '20260330'
UNION
SELECT 'orders', id FROM orders_ro WHERE id IN (SELECT order_id FROM lines) AND log_date BETWEEN '20260322' AND '20260330'
