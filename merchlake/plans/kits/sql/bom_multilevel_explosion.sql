-- Every path from a kit that reaches no cycle down to a base component.
WITH RECURSIVE reach(kit, sku) AS (
    SELECT sku_id, bundled_sku_id FROM bundled_sku_ro
    UNION
    SELECT kit, bundled_sku_id FROM reach JOIN bundled_sku_ro ON sku_id = sku
), paths(kit, sku, units, depth) AS (
    SELECT sku_id, bundled_sku_id, quantity, 1
    FROM bundled_sku_ro
    WHERE sku_id NOT IN (SELECT kit FROM reach WHERE sku IN (SELECT kit FROM reach WHERE kit = sku))
    UNION ALL
    SELECT kit, bundled_sku_id, units * quantity, depth + 1 FROM paths JOIN bundled_sku_ro ON sku_id = sku
)
SELECT kit AS kit_id, sku AS component_id, sum(units)::BIGINT AS total_qty, count(*) AS path_cnt, max(depth) AS max_depth
FROM paths
WHERE sku NOT IN (SELECT sku_id FROM bundled_sku_ro)
GROUP BY ALL
