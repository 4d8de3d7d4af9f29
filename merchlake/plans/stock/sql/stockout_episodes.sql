-- Runs of events without stock.
-- uses: stock_events
WITH numbered AS (
    SELECT *, row_number() OVER in_order AS place, lead(updated_at) OVER in_order AS next_at
    FROM stock_events
    WINDOW in_order AS (PARTITION BY stock_id ORDER BY updated_at, id)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY stock_id ORDER BY place) AS run FROM numbered WHERE after_quantity <= 0
)
SELECT stock_id, arg_min(id, place) AS start_id, min(updated_at) AS started_at, last(next_at ORDER BY place) AS ended_at,
       count(*) AS event_cnt, min(after_quantity) AS lowest_qty, sum(abs(out_complete_qty))::BIGINT AS shipped_qty
FROM runs
GROUP BY stock_id, run
