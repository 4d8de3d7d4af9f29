-- The data lines of the landed CSV files, split into unquoted cells.
SELECT kind, file_id, week_start, (place - 1)::INT AS line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM (SELECT DISTINCT * FROM landed_files WHERE kind LIKE '%_csv'),
     unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY lines(line, place)
WHERE place > 1
