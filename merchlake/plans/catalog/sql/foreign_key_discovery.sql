-- Id columns and the keys that hold at least half of their values.
-- uses: replica_cells
WITH ids AS (
    SELECT DISTINCT table_name, column_name, value,
           position = 1 OR table_name || '.' || column_name IN (
               'sku_ro.sku_group_id', 'order_line_ro.order_bundle_id', 'claim_line_ro.claim_id',
               'warehouse_item_ro.header_id', 'delivery_item_ro.delivery_id') AS is_key
    FROM replica_cells
    WHERE position = 1 OR ends_with(column_name, '_id')
),
found AS (
    SELECT p.table_name, p.column_name, k.table_name AS target_table, k.column_name AS target_column, count(*) AS held
    FROM ids p JOIN ids k USING (value)
    WHERE k.is_key AND NOT p.is_key
    GROUP BY ALL
)
SELECT p.table_name, p.column_name, target_table, target_column, distinct_cnt, coalesce(held, 0) AS found_cnt,
       found_cnt / nullif(distinct_cnt, 0) AS found_share
FROM (SELECT table_name, column_name, count(value) AS distinct_cnt FROM ids WHERE NOT is_key GROUP BY ALL) p
LEFT JOIN found f ON f.table_name = p.table_name AND f.column_name = p.column_name AND 2 * held >= distinct_cnt
