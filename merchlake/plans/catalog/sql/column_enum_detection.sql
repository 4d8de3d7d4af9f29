-- Code lists, from exact counts of every column.
-- uses: replica_cells
WITH counted AS (
    SELECT table_name, column_name, value, is_numeric, count(*) AS row_cnt
    FROM replica_cells
    WHERE NOT is_list AND value IS NOT NULL AND NOT regexp_matches(column_name, '_at|_date|createdat|updatedat|deletedat')
    GROUP BY ALL
)
SELECT * EXCLUDE (is_numeric)
FROM counted
WINDOW codes AS (PARTITION BY table_name, column_name)
QUALIFY count(*) OVER codes BETWEEN 2 AND 15
    AND max(length(value)) OVER codes <= 80
    AND NOT (bool_and(is_numeric) OVER codes
             AND max(try_cast(value AS DECIMAL(30, 6))) OVER codes - min(try_cast(value AS DECIMAL(30, 6))) OVER codes > 100)
    AND (count(*) OVER codes <= 8
         OR regexp_matches(column_name, 'status|type|state|kind|method|reason|grade|level|role|gender|country|currency|lang'))
