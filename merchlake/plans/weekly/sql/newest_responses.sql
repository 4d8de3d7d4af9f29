-- The newest search response per kind, keyword and week; its document is null if it is no JSON.
SELECT kind, file_id, subject AS keyword, week_start, try_cast(body AS JSON) AS document
FROM landed_files
WHERE subject IS NOT NULL AND week_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, subject, week_start ORDER BY file_id DESC) = 1
