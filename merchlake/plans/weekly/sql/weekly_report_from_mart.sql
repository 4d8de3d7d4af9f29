-- Each week's five most bought products with trends, news and posts.
-- uses: top_products_by_buyers, product_core_keywords, search_trend_change, news_article_picks, board_post_picks
WITH buzz AS (
    FROM search_trend_change
    FULL JOIN (SELECT keyword, week_start,
                      string_agg(format('- [{}] {}: {}', pub_date, title, description), chr(10) ORDER BY position) AS news
               FROM news_article_picks GROUP BY ALL) USING (keyword, week_start)
    FULL JOIN (SELECT keyword, week_start,
                      string_agg(format('- [{}] {}: {}', post_date, title, board), chr(10) ORDER BY position) AS posts
               FROM board_post_picks GROUP BY ALL) USING (keyword, week_start)
)
SELECT t.*, k.keyword, p.change_pct AS product_change_pct, p.direction AS product_direction,
       a.change_pct AS artist_change_pct, a.direction AS artist_direction,
       coalesce(p.news, '없음') AS product_news, coalesce(a.news, '없음') AS artist_news,
       coalesce(p.posts, '없음') AS product_posts, coalesce(a.posts, '없음') AS artist_posts
FROM top_products_by_buyers t
JOIN product_core_keywords k USING (product_name)
LEFT JOIN buzz p ON p.week_start = t.week_start AND p.keyword = k.keyword
LEFT JOIN buzz a ON a.week_start = t.week_start AND a.keyword = t.artist_name
