-- Order lines that count as sales.
SELECT *, (created_at + INTERVAL 9 HOUR)::DATE AS sales_day
FROM order_line_ro
WHERE status IN ('COMPLETED', 'CONFIRMED') AND deleted_at IS NULL
