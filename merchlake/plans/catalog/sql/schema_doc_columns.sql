-- The columns of each table's newest schema document, read line by line.
WITH lines AS (
    SELECT subject AS table_name, line, place,
           arg_max(line, place) FILTER (regexp_matches(line, '^(\*\*|##)')) OVER (PARTITION BY subject ORDER BY place) AS heading
    FROM (FROM landed_files
          WHERE kind = 'schema_doc' AND subject IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY subject ORDER BY file_id DESC) = 1),
         unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY numbered(line, place)
), documented AS (
    SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY place))::INT AS position,
           string_split(replace(line, '\|', '/'), '|') AS cells, replace(trim(cells[2]), '`', '') AS column_name
    FROM lines
    WHERE starts_with(line, '| `')
), listed AS (
    SELECT table_name, regexp_extract(line, '^- `(.*?)`: ', 1) AS column_name,
           arg_max(regexp_extract(line, '^- `.*?`: (.*)', 1), place) AS codes
    FROM lines
    WHERE starts_with(heading, '**Enum values:**')
    GROUP BY ALL
)
SELECT table_name, position, column_name,
       CASE WHEN cells[3] ILIKE '%TIMESTAMP%' THEN 'ts' WHEN cells[3] ILIKE '%BIGINT%' THEN 'bigint'
            WHEN cells[3] ILIKE '%DOUBLE%' THEN 'double' WHEN cells[3] ILIKE '%BOOLEAN%' THEN 'bool'
            WHEN cells[3] ILIKE '%JSON%' THEN 'json' ELSE 'varchar' END AS short_type,
       coalesce(contains(cells[5], '(nullable)') OR contains(cells[5], '⚠️ NULL'), false) AS nullable,
       list_filter(list_transform(string_split(coalesce(codes, ''), ' / '), lambda code: trim(code)),
                   lambda code: length(code) BETWEEN 1 AND 80
                                AND NOT regexp_matches(code, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}')) AS enum_values
FROM documented
LEFT JOIN listed USING (table_name, column_name)
