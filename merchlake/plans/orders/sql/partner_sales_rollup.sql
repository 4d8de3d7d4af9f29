-- Monthly sales at three levels, from one mart row per line.
-- uses: order_mart
SELECT ['model', 'partner', NULL, 'month'][1 + grouping(partner_id, bm_type)] AS level, sales_month, partner_id, bm_type,
       count(DISTINCT user_id) AS buyer_cnt, count(DISTINCT order_id) AS order_cnt, count(*) AS line_cnt,
       sum(quantity)::BIGINT AS quantity, coalesce(sum(line_krw_amount::DECIMAL(18, 2)), 0)::DOUBLE AS line_krw_amount
FROM (SELECT *, completed_dt[:7] AS sales_month
      FROM order_mart
      QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY bm_type, partner_id, user_id) = 1)
GROUP BY sales_month, ROLLUP (partner_id, bm_type)
