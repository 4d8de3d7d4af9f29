-- Every cell of the replica tables, with its row's key, its stored type and its value as text.
WITH described AS (
    SELECT 'stock_usage_ro' AS table_name, id, struct_pack(*COLUMNS(*))::JSON AS document,
           [UNPACK(typeof(COLUMNS(*)))] AS types, [UNPACK(COLUMNS(*)::TEXT)] AS texts
    FROM stock_usage_ro
    UNION ALL SELECT 'stock_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)] FROM stock_ro t
    UNION ALL SELECT 'sku_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)] FROM sku_ro t
    UNION ALL SELECT 'bundled_sku_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)]
              FROM bundled_sku_ro t
    UNION ALL SELECT 'payment_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)] FROM payment_ro t
    UNION ALL SELECT 'orders_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)] FROM orders_ro t
    UNION ALL SELECT 'order_line_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)]
              FROM order_line_ro t
    UNION ALL SELECT 'claim_line_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)]
              FROM claim_line_ro t
    UNION ALL SELECT 'warehouse_item_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)]
              FROM warehouse_item_ro t
    UNION ALL SELECT 'delivery_item_ro', id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)]
              FROM delivery_item_ro t
    UNION ALL SELECT 'master_ro', _id, t::JSON, [UNPACK(typeof(COLUMNS(*)))], [UNPACK(COLUMNS(*)::TEXT)] FROM master_ro t
)
SELECT *, stored_type LIKE '%[]' AS is_list, if(stored_type = 'TIMESTAMP', exact_value[:19], exact_value) AS value,
       regexp_full_match(value, '[+-]?\d+(\.\d+)?') AS is_numeric
FROM (SELECT table_name, id, unnest(json_keys(document)) AS column_name, generate_subscripts(types, 1)::INT AS position,
             unnest(types) AS stored_type, unnest(texts) AS exact_value
      FROM described)
