-- Product pairs that share at least three orders.
-- uses: sold_lines
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM sold_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_cnt, a.baskets AS a_cnt, b.baskets AS b_cnt,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
