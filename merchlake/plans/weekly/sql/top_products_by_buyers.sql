-- Each week's five products with the most buyers.
-- uses: order_mart
WITH products AS (
    SELECT date_trunc('week', completed_dt::DATE)::DATE AS week_start, product_name, artist_name,
           count(DISTINCT user_id) AS buyer_cnt, count(DISTINCT order_id) AS order_cnt,
           trunc(coalesce(sum(krw_amount::DECIMAL(18, 2)) FILTER (amt_rk = 1), 0))::BIGINT AS gmv
    FROM order_mart
    WHERE length(product_name) > 0
    GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY buyer_cnt DESC, product_name, artist_name))::INT AS position,
       * EXCLUDE (week_start)
FROM products
QUALIFY position <= 5
