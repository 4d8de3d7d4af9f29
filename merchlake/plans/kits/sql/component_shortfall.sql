-- Waiting orders against physical stock. From the highest kits down, what is not on hand becomes a need for parts.
-- uses: bom_multilevel_explosion
WITH RECURSIVE heights AS MATERIALIZED (
    SELECT kit_id AS sku_id, max(max_depth) AS height FROM bom_multilevel_explosion GROUP BY ALL
),
positions (level, sku_id, warehouse_id, direct_qty, via_kit_qty, physical_qty) AS (
    SELECT (SELECT coalesce(max(height), 0) FROM heights), sku_id, warehouse_id, sum(waiting)::BIGINT, 0::BIGINT,
           sum(held)::BIGINT
    FROM (SELECT sku_id, warehouse_id, greatest(quantity - coalesce(outgoing_quantity, 0), 0) AS waiting, 0 AS held
          FROM warehouse_item_ro
          WHERE kind = 'OUTGOING' AND status IN ('WAIT', 'HOLD')
          UNION ALL
          SELECT sku_id, warehouse_id, 0, physical_quantity FROM stock_ro)
    GROUP BY 2, 3
    UNION ALL
    SELECT level - 1, if(passed_on, b.bundled_sku_id, p.sku_id), warehouse_id, sum(if(passed_on, 0, direct_qty))::BIGINT,
           sum(if(passed_on, b.quantity * greatest(direct_qty + via_kit_qty - greatest(physical_qty, 0), 0),
                  via_kit_qty))::BIGINT,
           sum(if(passed_on, 0, physical_qty))::BIGINT
    FROM (SELECT *, unnest([false, true]) AS passed_on FROM positions) p
    LEFT JOIN (SELECT *, true AS opens FROM bundled_sku_ro JOIN heights USING (sku_id)) b
        ON b.opens = passed_on AND b.sku_id = p.sku_id AND b.height = level
    WHERE level > 0 AND (NOT passed_on OR b.opens)
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (level), direct_qty + via_kit_qty - greatest(physical_qty, 0) AS short_qty
FROM positions ANTI JOIN heights USING (sku_id)
WHERE level = 0 AND short_qty > 0
