-- Completed receipts per partner and warehouse.
SELECT biz_partner_id, warehouse_id, count(DISTINCT header_id) AS order_cnt, count(*) AS item_cnt,
       sum(quantity)::BIGINT AS requested_qty, coalesce(sum(incoming_quantity), 0)::BIGINT AS received_qty,
       coalesce(sum(damaged_quantity), 0)::BIGINT AS damaged_qty, coalesce(sum(missing_quantity), 0)::BIGINT AS missing_qty,
       order_cnt - count(DISTINCT header_id) FILTER (coalesce(incoming_quantity, 0) <> quantity) AS exact_order_cnt,
       received_qty / nullif(requested_qty, 0) AS fill_rate
FROM warehouse_item_ro
WHERE kind = 'INCOMING' AND status = 'COMPLETED'
GROUP BY 1, 2
