-- The catalog after merging the documents into it.
-- uses: catalog_entries, schema_doc_columns
WITH domains(place, domain, prefixes) AS (
    VALUES (1, 'user', 'user'), (2, 'sku', 'sku|stock|adjustment|logistics|bundled'),
           (3, 'order', 'cart|checkout|order|preemptive|purchased'), (4, 'claim', 'claim'),
           (5, 'delivery', 'delivery|outgoing|incoming|pickup|location|international|zone|remote'),
           (6, 'payment', 'pg|payment|commission|exchange_rate'), (7, 'coupon', 'coupon'),
           (8, 'partner', 'partner|biz_partner|contract|sale_country'),
           (9, 'product', 'mall|artist|product|collection|platform|sold|notice|community'), (10, 'etc', '')
)
SELECT d.table_name,
       if(d.table_name IN (SELECT table_name FROM catalog_entries),
          (SELECT any_value(domain) FROM catalog_entries e WHERE e.table_name = d.table_name),
          (SELECT arg_min(domain, place) FROM domains WHERE regexp_matches(lower(d.table_name), '^(' || prefixes || ')')))
           AS domain,
       d.position, d.column_name, d.short_type, coalesce(old.annotation, '') AS annotation
FROM schema_doc_columns d
LEFT JOIN catalog_entries old ON old.table_name = d.table_name AND old.column_name = d.column_name AND old.is_last
UNION ALL
SELECT * EXCLUDE (is_last)
FROM catalog_entries
WHERE position IS NOT NULL AND table_name NOT IN (SELECT table_name FROM schema_doc_columns)
