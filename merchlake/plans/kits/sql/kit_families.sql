-- Families, by letting the id of every SKU without a smaller neighbour spread to all greater SKUs it reaches.
WITH RECURSIVE links(a, b) AS (
    SELECT sku_id, bundled_sku_id FROM bundled_sku_ro UNION SELECT bundled_sku_id, sku_id FROM bundled_sku_ro
), spread(sku_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM spread JOIN links ON a = sku_id WHERE origin < b
)
SELECT *, count(*) OVER relatives AS family_size,
       count(*) FILTER (sku_id IN (SELECT sku_id FROM bundled_sku_ro)) OVER relatives AS kit_cnt
FROM (SELECT sku_id, min(origin) AS family_id FROM spread GROUP BY ALL)
WINDOW relatives AS (PARTITION BY family_id)
