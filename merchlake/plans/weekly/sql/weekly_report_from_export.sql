-- Each week's five best-scored products with trend and news.
-- uses: product_export_load, search_trend_change, news_article_picks
WITH best AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY score DESC, file_id, line_no))::INT AS position
    FROM product_export_load
    WHERE week_start IS NOT NULL
    QUALIFY position <= 5
), news AS (
    SELECT keyword, week_start, count(*) AS articles,
           string_agg(format('- [{}] {}: {}', pub_date, title, description), chr(10) ORDER BY position) AS listing
    FROM news_article_picks
    GROUP BY ALL
)
SELECT b.week_start, position, product_name, artist_name, visitor_cnt, buyer_cnt, order_cnt, gmv, score,
       if(visitor_cnt > 0, round_even(1000 * buyer_cnt / visitor_cnt, 0) / 10, 0) AS conversion_pct,
       floor(gmv / 10000)::BIGINT AS gmv_10k, this_avg, prev_avg, change_pct, direction,
       coalesce(articles, 0)::INT AS news_cnt, coalesce(listing, '관련 뉴스 없음') AS news_text
FROM best b
LEFT JOIN search_trend_change t ON t.week_start = b.week_start AND t.keyword = product_name
LEFT JOIN news n ON n.week_start = b.week_start AND n.keyword = artist_name || ' ' || product_name
