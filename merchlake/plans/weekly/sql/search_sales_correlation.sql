-- Correlation of the search index with units sold.
-- uses: newest_responses, trend_points, sold_lines
WITH points AS (
    SELECT *, (SELECT coalesce(sum(quantity), 0) FROM sold_lines
               WHERE trim(product_name, ' ') = keyword AND sales_day = period) AS sold
    FROM newest_responses
    JOIN trend_points USING (file_id)
    WHERE keyword IN (SELECT trim(product_name, ' ') FROM sold_lines)
)
SELECT keyword, week_start, count(*) AS point_cnt, sum(sold)::BIGINT AS units,
       if(count(*) >= 3 AND count(DISTINCT ratio) > 1 AND count(DISTINCT sold) > 1, round(corr(ratio, sold), 6), NULL)
           AS correlation
FROM points
GROUP BY ALL
