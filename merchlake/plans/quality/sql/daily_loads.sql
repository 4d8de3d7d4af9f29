-- The rows of the tables that are loaded by day, in one shape.
WITH shop AS (
    SELECT 'payment_ro' AS table_name, id, log_date, created_at, status FROM payment_ro
    UNION ALL SELECT 'orders_ro', id, log_date, created_at, status FROM orders_ro
    UNION ALL SELECT 'order_line_ro', id, log_date, created_at, status FROM order_line_ro
    UNION ALL SELECT 'claim_line_ro', id, log_date, created_at, status FROM claim_line_ro
    UNION ALL SELECT 'delivery_item_ro', id, log_date, created_at, status FROM delivery_item_ro
)
SELECT table_name, id, log_date AS load_text, try_strptime(log_date, '%Y%m%d')::DATE AS load_day,
       created_at::DATE AS due_day, status AS value
FROM shop
UNION ALL
SELECT 'stock_usage_ro', id, dt, try_strptime(dt, '%Y-%m-%d')::DATE, (updated_at + INTERVAL 9 HOUR)::DATE, type
FROM stock_usage_ro
