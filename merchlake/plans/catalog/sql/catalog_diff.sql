-- Differences between the catalog and the documents.
-- uses: catalog_entries, schema_doc_columns
WITH documented AS (
    SELECT table_name, column_name, arg_max(short_type, position) AS new_type FROM schema_doc_columns GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN table_name NOT IN (SELECT table_name FROM catalog_entries) THEN 'new_table'
            WHEN position IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       short_type AS old_type, new_type, annotation
FROM documented
FULL JOIN (FROM catalog_entries WHERE is_last) USING (table_name, column_name)
WHERE table_name IN (SELECT table_name FROM documented) AND (new_type IS NULL OR short_type IS DISTINCT FROM new_type)
