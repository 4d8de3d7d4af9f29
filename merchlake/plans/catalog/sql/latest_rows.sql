-- The hundred latest orders of the newest load.
FROM orders_ro WHERE log_date = (SELECT max(log_date) FROM orders_ro) ORDER BY id DESC LIMIT 100
