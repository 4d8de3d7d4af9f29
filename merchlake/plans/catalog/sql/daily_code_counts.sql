-- Orders per load day and status.
SELECT log_date AS load_day, status AS code, count(*) AS row_cnt FROM orders_ro GROUP BY ALL
