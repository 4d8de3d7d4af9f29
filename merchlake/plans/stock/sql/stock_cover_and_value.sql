-- Stock value, days of cover and ABC class.
-- uses: stock_events
WITH stocked AS (
    SELECT sku_id, sum(physical_quantity)::BIGINT AS physical_qty, sum(available_quantity)::BIGINT AS available_qty
    FROM stock_ro
    GROUP BY ALL
), recent AS (
    SELECT sku_id, sum(abs(out_complete_qty)) AS units
    FROM stock_events
    WHERE (SELECT max(event_day) FROM stock_events) - event_day < 28
    GROUP BY ALL
), valued AS (
    SELECT stocked.*, coalesce(units, 0)::BIGINT AS outflow_qty,
           greatest(available_qty, 0) * 28 / nullif(units, 0) AS cover_days,
           (((try_cast(regexp_extract(price_amount, '^\d+(\.\d+)?$') AS DECIMAL(24, 6)) * 1000000)::HUGEINT
             * greatest(physical_qty, 0) + 550000) // 1100000)::BIGINT AS stock_value
    FROM stocked
    JOIN sku_ro ON id = sku_id AND deleted_at IS NULL
    LEFT JOIN recent USING (sku_id)
)
SELECT * EXCLUDE (ahead, whole),
       CASE WHEN ahead < whole * 80 THEN 'A' WHEN ahead < whole * 95 THEN 'B' WHEN ahead IS NOT NULL THEN 'C' END AS value_class
FROM (SELECT *, 100 * (sum(stock_value) OVER (ORDER BY stock_value DESC, sku_id) - stock_value) AS ahead,
             sum(stock_value) OVER () AS whole
      FROM valued)
