-- Every barcode's kits and their components, for the review week.
-- uses: stock_events, sold_lines, mapped_skus
WITH found AS (
    SELECT DISTINCT k.barcode AS lookup_barcode, b.sku_id
    FROM sku_ro k
    JOIN (SELECT sku_id, unnest([sku_id, bundled_sku_id]) AS member FROM bundled_sku_ro) b ON b.member = k.id
    WHERE k.deleted_at IS NULL AND k.barcode IS NOT NULL
), shipped AS (
    SELECT sku_id AS bundled_sku_id, sum(abs(out_complete_qty))::BIGINT AS units
    FROM stock_events
    WHERE event_day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
    GROUP BY ALL
)
SELECT lookup_barcode, b.id AS bom_id, kit.biz_partner_id, coalesce(kit.barcode, kit.sku_code) AS parent_barcode,
       kit.name AS parent_sku_nm, kit.sku_code AS parent_sku_code, coalesce(part.barcode, part.sku_code) AS component_barcode,
       part.name AS component_sku_nm, part.sku_code AS component_sku_code, b.quantity AS unit_qty,
       (SELECT coalesce(sum(l.quantity), 0) FROM sold_lines l
        WHERE l.sku_id = b.sku_id AND sales_day <= DATE '2026-03-29')::BIGINT AS cumul_sales,
       coalesce(units, 0) AS actual_outgoing, if(unit_qty > 0, actual_outgoing // unit_qty, 0) AS implied_parent_sales,
       if(part.barcode = lookup_barcode, '★ 조회 SKU', '') AS note
FROM found
JOIN bundled_sku_ro b USING (sku_id)
LEFT JOIN shipped USING (bundled_sku_id)
LEFT JOIN mapped_skus kit ON kit.id = b.sku_id
LEFT JOIN mapped_skus part ON part.id = b.bundled_sku_id
