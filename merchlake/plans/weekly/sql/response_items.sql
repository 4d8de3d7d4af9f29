-- The items of the newest news and board responses, with their titles and descriptions cleaned.
-- uses: newest_responses
SELECT kind, keyword, week_start, place, item,
       list_transform(['title', 'description'], lambda field: regexp_replace(
           replace(replace(regexp_replace(coalesce(json_extract_string(item, field), ''), '<[^>]+>', '', 'g'),
                           '&quot;', '"'), '&amp;', '&'),
           '^\s+|\s+$', '', 'g')) AS cleaned
FROM newest_responses, unnest(json_extract(document, '$.items[*]')) WITH ORDINALITY items(item, place)
