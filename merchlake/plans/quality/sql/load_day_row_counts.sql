-- Rows, ids and late rows per load day.
-- uses: daily_loads
SELECT table_name, load_day, count(*) AS row_cnt, count(DISTINCT id) AS id_cnt, count(*) FILTER (load_day > due_day) AS late_cnt
FROM daily_loads
GROUP BY ALL
