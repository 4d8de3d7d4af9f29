-- Product names without edition marks and brackets.
WITH cleaned AS (
    SELECT DISTINCT product_name,
           product_name.regexp_replace('\s+[A-Za-z]\s*(ver|type|edition)\.?', '', 'gi')
                       .regexp_replace('\s+(ver|version|type|edition)\.?\s*[A-Za-z]?', '', 'gi')
                       .regexp_replace('[(){}\[\]]', '', 'g')
                       .regexp_replace('^\s+|\s+$', '', 'g') AS bare,
           regexp_extract_all(bare, '\S+') AS words
    FROM order_line_ro
    WHERE product_name IS NOT NULL
)
SELECT product_name, if(len(words) > 3, array_to_string(words[:3], ' '), bare) AS keyword FROM cleaned
