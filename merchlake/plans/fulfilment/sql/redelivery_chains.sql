-- Redeliveries followed link by link.
WITH RECURSIVE links AS (
    SELECT delivery_id, min(origin_delivery_id) AS parent FROM delivery_item_ro GROUP BY ALL HAVING parent IS NOT NULL
), walk(start, reached, seen) AS (
    SELECT delivery_id, parent, [delivery_id] FROM links
    UNION ALL
    SELECT start, parent, list_append(seen, reached) FROM walk JOIN links ON delivery_id = reached WHERE reached NOT IN seen
)
SELECT delivery_id, reached AS root_delivery_id, (len(seen) + 1)::INT AS attempt
FROM links
LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT delivery_id FROM links)) ON start = delivery_id
