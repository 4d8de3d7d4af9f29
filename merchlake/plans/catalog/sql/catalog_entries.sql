-- The columns of each table's newest catalog entry; a valid entry without columns has one row without a position.
WITH entries AS (
    SELECT subject AS table_name, try_cast(last(body ORDER BY file_id) AS JSON) AS entry
    FROM landed_files
    WHERE kind = 'catalog_entry' AND subject IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT table_name, place::INT AS position, (cells ->> 0) AS column_name, (cells ->> 1) AS short_type,
           (cells ->> 2) AS annotation, place = max(place) OVER (PARTITION BY table_name, column_name) AS is_last
    FROM entries, unnest(json_extract(entry, '$.cols[*]')) WITH ORDINALITY numbered(cells, place)
)
SELECT table_name, (entry ->> 'domain') AS domain, listed.* EXCLUDE (table_name)
FROM entries
LEFT JOIN listed USING (table_name)
WHERE entry IS NOT NULL
