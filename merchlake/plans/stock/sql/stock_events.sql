-- Each stock event once, with its business day and its delta under the column of its type.
SELECT DISTINCT *, (updated_at + INTERVAL 9 HOUR)::DATE AS event_day,
       delta * (type = 'INCOMING_COMPLETED')::INT AS incoming_qty,
       delta * (type = 'ADJUSTMENT_COMPLETED')::INT AS adjustment_qty,
       delta * (type = 'OUTGOING_COMPLETED')::INT AS out_complete_qty,
       delta * (type = 'OUTGOING_REQUESTED')::INT AS out_request_qty,
       delta * (type = 'OUTGOING_CANCELLED')::INT AS out_cancel_qty,
       delta AS net_delta
FROM stock_usage_ro
