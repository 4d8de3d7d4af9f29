-- The week's points between their own low and high.
-- uses: newest_responses, trend_points
SELECT keyword, week_start, (row_number() OVER (series ORDER BY place))::INT AS position, period, ratio,
       coalesce((ratio - min(ratio) OVER series) / nullif(max(ratio) OVER series - min(ratio) OVER series, 0), 0) AS scaled
FROM newest_responses
JOIN trend_points USING (file_id)
WHERE period - week_start BETWEEN 0 AND 6
WINDOW series AS (PARTITION BY file_id)
