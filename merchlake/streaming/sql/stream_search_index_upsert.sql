-- Each keyword's index per day, from the newest file that has the day.
-- uses: trend_points
SELECT subject AS keyword, period, ratio, file_id
FROM trend_points
JOIN landed_files USING (file_id)
WHERE subject IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject, period ORDER BY file_id DESC, place DESC) = 1
