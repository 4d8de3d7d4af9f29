-- Each load day's event times, and its share of the week under review.
WITH events AS (
    SELECT dt, updated_at, delta, count(*) AS copies, (updated_at + INTERVAL 9 HOUR)::DATE AS event_day,
           event_day BETWEEN '2026-03-23' AND '2026-03-29' AS in_period
    FROM stock_usage_ro
    GROUP BY id, dt, updated_at, delta
)
SELECT dt AS load_day, sum(copies)::BIGINT AS row_cnt, min(updated_at) AS first_time, max(updated_at) AS last_time,
       min(event_day) <= '2026-03-29' AND max(event_day) >= '2026-03-23' AS needed,
       count(*) FILTER (in_period) AS period_event_cnt,
       coalesce(sum(delta) FILTER (in_period), 0)::BIGINT AS period_delta
FROM events
GROUP BY dt
