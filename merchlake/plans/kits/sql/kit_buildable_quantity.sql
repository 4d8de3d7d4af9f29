-- Kits that each warehouse could assemble.
WITH needs AS (
    SELECT sku_id, bundled_sku_id, sum(quantity) AS need FROM bundled_sku_ro WHERE quantity > 0 GROUP BY ALL
), sites AS (
    SELECT DISTINCT n.sku_id, warehouse_id FROM needs n JOIN stock_ro s ON s.sku_id = n.bundled_sku_id
), allowances AS (
    SELECT *, (SELECT greatest(sum(available_quantity), 0) FROM stock_ro s
               WHERE s.sku_id = bundled_sku_id AND s.warehouse_id = sites.warehouse_id) // need AS kits
    FROM sites
    JOIN needs USING (sku_id)
)
SELECT sku_id, warehouse_id, min(kits)::BIGINT AS buildable_qty,
       first(bundled_sku_id ORDER BY kits, bundled_sku_id) AS limiting_sku_id, count(*) AS component_cnt
FROM allowances
GROUP BY ALL
