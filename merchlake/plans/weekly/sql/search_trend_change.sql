-- Week-over-week change of the search index. Means are worked out in tenths, from exact millionths.
-- uses: newest_responses, trend_points
WITH means AS (
    SELECT keyword, week_start,
           coalesce(round_even(avg(millionths) FILTER (period - week_start BETWEEN 0 AND 6) / 1e5, 0), 0) AS this_tenths,
           coalesce(round_even(avg(millionths) FILTER (period - week_start BETWEEN -7 AND -1) / 1e5, 0), 0) AS prev_tenths
    FROM newest_responses
    LEFT JOIN (SELECT *, (ratio * 1e6)::BIGINT AS millionths FROM trend_points) USING (file_id)
    WHERE kind = 'trend' AND json_type(document, '$.results[0].data') = 'ARRAY'
    GROUP BY ALL
)
SELECT keyword, week_start, this_tenths / 10 AS this_avg, prev_tenths / 10 AS prev_avg,
       coalesce(round_even(1000 * (this_tenths - prev_tenths) / nullif(prev_tenths, 0), 0)::BIGINT / 10, 0) AS change_pct,
       if(change_pct > 5, '상승', if(change_pct < -5, '하락', '보합')) AS direction
FROM means
