-- Types inferred from names and from every value read as text.
-- uses: replica_cells
WITH seen AS (
    SELECT table_name, column_name, arg_min(value, id) AS shown, bool_and(is_numeric) AS all_numeric,
           bool_and(NOT regexp_matches(value, '\.\d*[1-9]')) AS all_whole,
           bool_and(upper(value) IN ('TRUE', 'FALSE', '1', '0', 'YES', 'NO')) AS all_boolean
    FROM replica_cells
    WHERE NOT is_list
    GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN shown IS NULL THEN 'VARCHAR'
            WHEN column_name = 'id' OR ends_with(column_name, '_id') THEN if(all_numeric, 'BIGINT', 'VARCHAR')
            WHEN regexp_matches(column_name, '_at|_date|date_|time|_dt|started|ended|created|updated|deleted|expired|activated')
                THEN if(regexp_matches(shown, '^\d{4}-\d{2}-\d{2}') AND regexp_matches(shown, '[T:]'), 'TIMESTAMP', 'VARCHAR')
            WHEN regexp_matches(column_name, 'snapshot|options?$|data$|info$|detail$|meta|address|images?$|categories?|slots|'
                                             || 'banners?|i18n|profile|ogimage|condition|discount')
                 AND shown[1] IN ('{', '[') THEN 'VARCHAR (JSON)'
            WHEN all_numeric THEN if(all_whole, 'BIGINT', 'DOUBLE')
            WHEN all_boolean THEN 'BOOLEAN'
            WHEN regexp_matches(shown, '^\d{4}-\d{2}-\d{2}T') THEN 'TIMESTAMP'
            ELSE 'VARCHAR'
       END AS inferred_type,
       coalesce(if(length(shown) > 60, shown[:57] || '...', shown), 'NULL') AS sample_value
FROM seen
