-- The good lines of the product exports.
-- uses: landed_csv_lines
SELECT file_id, line_no, week_start,
       regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS product_name,
       regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS artist_name,
       coalesce(try_cast(cells[3] AS BIGINT), 0) AS visitor_cnt, coalesce(try_cast(cells[4] AS BIGINT), 0) AS buyer_cnt,
       coalesce(try_cast(cells[5] AS BIGINT), 0) AS order_cnt,
       coalesce(try_cast(split_part(cells[6], '.', 1) AS BIGINT), 0) AS gmv, (4 * visitor_cnt + 6 * buyer_cnt) / 10 AS score
FROM landed_csv_lines
WHERE kind = 'product_csv' AND len(cells) = 6 AND regexp_full_match(cells[6], '([+-]?\d+(\.\d+)?)?')
  AND list_bool_and(list_transform(cells[3:5], lambda cell: regexp_full_match(cell, '([+-]?\d+)?')))
