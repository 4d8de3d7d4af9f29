-- The usable entries of every trend file.
SELECT file_id, place, try_cast(regexp_extract(entry ->> 'period', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS period,
       try_cast(entry ->> 'ratio' AS DOUBLE) AS ratio
FROM (SELECT DISTINCT * FROM landed_files WHERE kind = 'trend'),
     unnest(json_extract(try_cast(body AS JSON), '$.results[0].data[*]')) WITH ORDINALITY entries(entry, place)
WHERE period IS NOT NULL AND json_type(entry, '$.ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
