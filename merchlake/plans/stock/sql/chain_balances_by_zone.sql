-- Chain balances per stock and day, for UTC days (shift 0) and business days (shift 9), by plain set differences.
-- uses: stock_events
WITH dated AS (
    SELECT *, (updated_at + to_hours(shift))::DATE AS the_day,
           updated_at = min(updated_at) OVER (PARTITION BY shift, the_day, sku_id, stock_id) AS is_earliest,
           updated_at = max(updated_at) OVER (PARTITION BY shift, the_day, sku_id, stock_id) AS is_latest
    FROM (SELECT *, unnest([0, 9]) AS shift FROM stock_events)
), sets AS (
    SELECT shift, the_day, sku_id, stock_id, count(*) AS event_cnt,
           list(before_quantity ORDER BY updated_at, id) AS befores, list(after_quantity ORDER BY updated_at, id) AS afters,
           list(before_quantity) FILTER (is_earliest) AS early_befores, list(after_quantity) FILTER (is_earliest) AS early_afters,
           list(before_quantity) FILTER (is_latest) AS late_befores, list(after_quantity) FILTER (is_latest) AS late_afters
    FROM dated
    GROUP BY ALL
), ends AS (
    SELECT *, list_min(list_filter(befores, lambda q: q NOT IN afters)) AS chain_opening,
           list_min(list_filter(early_befores, lambda q: q NOT IN early_afters)) AS instant_opening,
           list_max(list_filter(afters, lambda q: q NOT IN befores)) AS chain_closing,
           list_max(list_filter(late_afters, lambda q: q NOT IN late_befores)) AS instant_closing
    FROM sets
)
SELECT shift, the_day AS event_day, sku_id, stock_id,
       coalesce(chain_opening, instant_opening, befores[1]) AS opening_stock,
       coalesce(chain_closing, instant_closing, afters[-1]) AS closing_stock,
       if(chain_opening IS NOT NULL, 'chain', if(instant_opening IS NOT NULL, 'instant', 'order')) AS opening_rule,
       if(chain_closing IS NOT NULL, 'chain', if(instant_closing IS NOT NULL, 'instant', 'order')) AS closing_rule,
       event_cnt
FROM ends
