-- Five articles of the week, or else the first five.
-- uses: response_items
WITH dated AS (
    SELECT *, try_strptime(regexp_extract(item ->> 'pubDate', '^[A-Za-z]{3}, (.{11})', 1), '%d %b %Y')::DATE AS published,
           coalesce(published - week_start BETWEEN 0 AND 6, false) AS in_week
    FROM response_items
    WHERE kind = 'news'
    QUALIFY in_week = bool_or(in_week) OVER (PARTITION BY keyword, week_start)
)
SELECT keyword, week_start, (row_number() OVER (PARTITION BY keyword, week_start ORDER BY place))::INT AS position,
       cleaned[1] AS title, coalesce(nullif(item ->> 'originallink', ''), item ->> 'link', '') AS link,
       cleaned[2] AS description, coalesce(published::TEXT, '') AS pub_date
FROM dated
QUALIFY position <= 5
