-- Every warehouse and day, set against every one of its outgoing orders.
WITH headers AS (
    SELECT warehouse_id, status, sum(quantity) OVER (PARTITION BY header_id) AS units,
           (created_at + INTERVAL 9 HOUR)::DATE AS opened,
           if(status IN ('COMPLETED', 'CANCELED'), greatest(opened, (updated_at + INTERVAL 9 HOUR)::DATE), NULL) AS closed
    FROM warehouse_item_ro
    WHERE kind = 'OUTGOING'
    QUALIFY id = min(id) OVER (PARTITION BY header_id) AND status IN ('WAIT', 'HOLD', 'COMPLETED', 'CANCELED')
),
days AS (
    SELECT unnest(generate_series(min(opened), max(coalesce(closed, opened)), INTERVAL 1 DAY))::DATE AS backlog_day
    FROM headers
)
SELECT warehouse_id, backlog_day, count(*) FILTER (opened = backlog_day) AS opened_cnt,
       count(*) FILTER (closed = backlog_day AND status = 'COMPLETED') AS completed_cnt,
       count(*) FILTER (closed = backlog_day AND status = 'CANCELED') AS canceled_cnt,
       count(*) FILTER (is_open) AS open_cnt, sum(if(is_open, units, 0))::BIGINT AS open_qty,
       (backlog_day - min(opened) FILTER (is_open))::INT AS oldest_days
FROM (SELECT *, coalesce(closed > backlog_day, true) AS is_open FROM days JOIN headers ON opened <= backlog_day)
GROUP BY warehouse_id, backlog_day
