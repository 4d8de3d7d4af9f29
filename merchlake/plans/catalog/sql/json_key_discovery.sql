-- Top-level JSON keys of text columns.
-- uses: replica_cells
SELECT table_name, column_name, json_key, count(*) AS row_cnt
FROM (SELECT *, unnest(list_distinct(json_keys(if(json_type(document) = 'ARRAY', (document -> 0), document)))) AS json_key
      FROM (SELECT *, try_cast(value AS JSON) AS document FROM replica_cells WHERE stored_type = 'VARCHAR'))
GROUP BY ALL
