-- The latest good line of each adjustment.
-- uses: landed_csv_lines
SELECT try_cast(cells[1] AS BIGINT) AS id, try_cast(cells[2] AS BIGINT) AS warehouse_id,
       try_cast(cells[3] AS BIGINT) AS sku_id, nullif(cells[4], '') AS status, nullif(cells[5], '') AS type,
       nullif(cells[6], '') AS reason, try_cast(cells[7] AS BIGINT) AS adjusted_quantity,
       try_cast(cells[8] AS BIGINT) AS adjusting_quantity, try_strptime(cells[9], '%Y-%m-%d %H:%M:%S.%g') AS updated_at
FROM landed_csv_lines
WHERE kind = 'adjustment_csv' AND len(cells) = 9 AND id IS NOT NULL AND updated_at IS NOT NULL AND length(cells[9]) = 23
  AND list_bool_and(list_transform(cells[1:3] || cells[7:8], lambda cell: regexp_full_match(cell, '([+-]?\d+)?')))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, file_id DESC, line_no DESC) = 1
