-- Rows per status in each table's newest load.
-- uses: daily_loads
SELECT table_name, load_text AS load_day, value, count(*) AS row_cnt
FROM (FROM daily_loads QUALIFY load_text = max(load_text) OVER (PARTITION BY table_name))
GROUP BY 1, 2, 3
