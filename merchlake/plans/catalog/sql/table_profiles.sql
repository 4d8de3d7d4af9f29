-- The profile of every column.
-- uses: replica_cells
SELECT table_name, column_name, position, count(*) AS row_cnt, count(*) - count(value) AS null_cnt,
       100 * null_cnt / row_cnt AS null_pct, if(null_pct > 30, 'high', if(null_pct > 5, 'nullable', '')) AS null_level,
       if(bool_or(is_list), NULL, count(DISTINCT exact_value)) AS distinct_cnt,
       (max(length(value)) FILTER (stored_type = 'VARCHAR'))::INT AS max_length,
       if(column_name IN ('id', '_id'), 'PK', if(ends_with(column_name, '_id'), 'FK', '')) AS key_role
FROM replica_cells
GROUP BY 1, 2, 3
