-- One finding per landed file.
WITH files AS (
    SELECT *, count(*) AS copy_cnt,
           CASE kind WHEN 'trend' THEN '$.results[0].data' WHEN 'news' THEN '$.items' WHEN 'board' THEN '$.items'
                     WHEN 'catalog_entry' THEN '$.cols' END AS path,
           string_split(CASE kind
               WHEN 'product_csv' THEN 'product_name,artist_name,visitor_cnt,buyer_cnt,order_cnt,gmv'
               WHEN 'adjustment_csv'
                   THEN 'id,warehouse_id,sku_id,status,type,reason,adjusted_quantity,adjusting_quantity,updated_at'
           END, ',') AS expected,
           CASE WHEN kind IN ('trend', 'news', 'board') THEN week_start || subject
                WHEN kind IN ('schema_doc', 'catalog_entry') THEN subject
                WHEN kind = 'product_csv' THEN week_start::TEXT
                WHEN kind = 'adjustment_csv' THEN '' END AS key,
           if(json_valid(body), body, NULL) AS document, string_split(body, chr(10)) AS lines
    FROM landed_files
    GROUP BY file_id, kind, subject, week_start, landed_at, body
)
SELECT file_id, kind, copy_cnt,
       CASE WHEN path IS NULL AND expected IS NULL AND kind <> 'schema_doc' THEN 'unknown_kind'
            WHEN key IS NULL THEN 'no_key'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN path IS NOT NULL AND document IS NULL THEN 'invalid_json'
            WHEN path IS NOT NULL AND json_type(document, path) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN NOT list_has_all(header, expected) THEN 'column_missing'
            WHEN header <> expected THEN 'header_differs'
            ELSE 'ok' END AS finding,
       CASE WHEN finding <> 'ok' THEN NULL
            WHEN path IS NOT NULL THEN json_array_length(document, path)
            WHEN expected IS NOT NULL THEN len(list_filter(lines[2:], lambda line: regexp_matches(line, '\S')))
            ELSE len(list_filter(lines, lambda line: starts_with(line, '| `'))) END::BIGINT AS record_cnt,
       if(key IS NOT NULL AND expected IS NULL, nullif(max(file_id) OVER (PARTITION BY kind, key), file_id), NULL)
           AS replaced_by
FROM (SELECT *, string_split(regexp_replace(lines[1], '^\x{FEFF}|\r$', '', 'g'), ',') AS header FROM files)
