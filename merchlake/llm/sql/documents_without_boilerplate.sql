WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
),
lines AS (
    SELECT page, source, site_pages, position, line, trim(line, E' \t\r\f' || chr(11)) AS bare
    FROM numbered, unnest(string_split(coalesce(text, ''), E'\n')) WITH ORDINALITY AS parts (line, position)
),
counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages FROM lines
),
judged AS (
    SELECT *, source IS NOT NULL AND bare <> '' AND pages >= 3 AND pages / site_pages > 0.05 AS boilerplate
    FROM counted
),
rebuilt AS (
    SELECT
        page,
        coalesce(string_agg(line, E'\n' ORDER BY position) FILTER (NOT boilerplate), '') AS kept,
        count(*) FILTER (boilerplate) AS lines_dropped
    FROM judged
    GROUP BY page
)
SELECT doc_id, source, if(text IS NULL, NULL, kept) AS text, lines_dropped
FROM numbered JOIN rebuilt USING (page)
