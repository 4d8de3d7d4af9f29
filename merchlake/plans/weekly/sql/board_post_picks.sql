-- The first five board posts.
-- uses: response_items
SELECT keyword, week_start, place::INT AS position, cleaned[1] AS title, coalesce(item ->> 'link', '') AS link,
       coalesce(item ->> 'cafename', '') AS board,
       coalesce(try_strptime(regexp_extract(written, '^[A-Za-z]{3}, (.{11})', 1), '%d %b %Y')::DATE::TEXT,
                regexp_extract(written, '(?s)^.{8}')) AS post_date
FROM (SELECT *, coalesce(nullif(item ->> 'postdate', ''), item ->> 'pubDate', '') AS written FROM response_items)
WHERE kind = 'board' AND place <= 5
