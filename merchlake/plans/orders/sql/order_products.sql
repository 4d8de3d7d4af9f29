-- Ordered products without test data.
-- uses: artist_partner_names, project_business_models
WITH collapsed AS (
    SELECT (created_at + INTERVAL 9 HOUR)::DATE AS dt, order_product_id, biz_partner_id, artist_id, mall_id, mall_name,
           product_id, product_type, project_id, max(product_name) AS product_name
    FROM order_line_ro
    WHERE abs(try_strptime(log_date, '%Y%m%d')::DATE - dt) <= 1
      AND product_type ILIKE 'general'
      AND NOT regexp_matches(artist_name || ' ' || mall_name, '테스트|test', 'i')
    GROUP BY ALL
)
SELECT DISTINCT dt, order_product_id, biz_partner_id AS partner_id, partner_nm, c.artist_id, artist_name, mall_id,
       mall_name, product_id, product_name, product_type, coalesce(p.project_id, 0) AS project_id,
       coalesce(project_name, 'NONE') AS project_name, coalesce(bm_type, 'NONE') AS bm_type, bm_type_nm
FROM collapsed c
LEFT JOIN artist_partner_names a ON a.artist_id = c.artist_id
LEFT JOIN project_business_models p ON p.project_id = c.project_id
