-- The catalog straight from the tables, without the detour through documents.
-- uses: table_profiles, column_type_inference, column_enum_detection
WITH codes AS (
    SELECT table_name, column_name,
           string_split(string_agg(translate(value, E'\r\n', '  '), ' / ' ORDER BY value), ' / ') AS listed
    FROM column_enum_detection
    GROUP BY ALL
)
SELECT table_name, if(table_name = 'stock_usage_ro', 'Stock events', table_name || ' 테이블 데이터.') AS description,
       max(column_name) FILTER (column_name IN ('dt', 'log_date')) OVER whole_table AS partition_column,
       max(column_name) FILTER (key_role = 'PK') OVER whole_table AS pk_column,
       CASE WHEN regexp_matches(table_name, '^(sku|stock|bundled)') THEN 'sku'
            ELSE coalesce(nullif(regexp_extract(table_name, '^(order|claim|delivery|payment)'), ''), 'etc') END AS domain,
       row_cnt, position, column_name,
       CASE inferred_type WHEN 'TIMESTAMP' THEN 'ts' WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR (JSON)' THEN 'json'
            ELSE coalesce(lower(inferred_type), if(column_name = 'i18n' AND null_cnt < row_cnt, 'json', 'varchar'))
       END AS short_type,
       null_pct > 5 AS nullable,
       list_filter(list_transform(coalesce(listed, []), lambda code: trim(code)),
                   lambda code: code <> '' AND NOT regexp_matches(code, '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d')) AS enum_values
FROM table_profiles
LEFT JOIN column_type_inference USING (table_name, column_name)
LEFT JOIN codes USING (table_name, column_name)
WINDOW whole_table AS (PARTITION BY table_name)
