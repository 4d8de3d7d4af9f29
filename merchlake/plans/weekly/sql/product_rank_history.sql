-- Each product's weekly rank and its movement, with cells found by the header of their file.
WITH split AS (
    SELECT file_id, week_start, place - 1 AS line_no, line,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (SELECT DISTINCT * FROM landed_files WHERE kind = 'product_csv' AND week_start IS NOT NULL),
         unnest(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')) WITH ORDINALITY t(line, place)
), named AS (
    SELECT l.file_id, l.week_start, l.line_no,
           list_transform(['product_name', 'artist_name', 'visitor_cnt', 'buyer_cnt', 'order_cnt', 'gmv'],
                          lambda name: coalesce(l.cells[-list_position(list_reverse(h.cells), name)], '')) AS cells
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 0
    WHERE l.line_no > 0 AND regexp_matches(l.line, '\S') AND len(l.cells) = len(h.cells)
), products AS (
    SELECT week_start,
           regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS product_name,
           regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS artist_name,
           coalesce(try_cast(cells[3] AS BIGINT), 0) AS visitor_cnt, coalesce(try_cast(cells[4] AS BIGINT), 0) AS buyer_cnt,
           coalesce(try_cast(split_part(cells[6], '.', 1) AS BIGINT), 0) AS gmv
    FROM named
    WHERE regexp_full_match(cells[6], '([+-]?\d+(\.\d+)?)?')
      AND list_bool_and(list_transform(cells[3:5], lambda cell: regexp_full_match(cell, '([+-]?\d+)?')))
    QUALIFY row_number() OVER (PARTITION BY week_start, product_name, artist_name ORDER BY file_id DESC, line_no DESC) = 1
), ranked AS (
    SELECT *, (4 * visitor_cnt + 6 * buyer_cnt) / 10 AS score,
           if(visitor_cnt > 0, round_even(1000 * buyer_cnt / visitor_cnt, 0) / 10, 0) AS conversion_pct,
           rank() OVER (PARTITION BY week_start ORDER BY 4 * visitor_cnt + 6 * buyer_cnt DESC) AS week_rank
    FROM products
)
SELECT r.*, p.week_rank AS prev_rank, r.visitor_cnt - p.visitor_cnt AS visitor_change,
       r.buyer_cnt - p.buyer_cnt AS buyer_change
FROM ranked r
LEFT JOIN ranked p ON (p.product_name, p.artist_name, p.week_start + 7) = (r.product_name, r.artist_name, r.week_start)
