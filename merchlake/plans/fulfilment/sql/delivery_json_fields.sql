-- Scalar fields of the deliveries' JSON columns.
WITH documents AS (
    SELECT id, try_cast(item_info AS JSON) AS item, try_cast(order_snapshot AS JSON) AS totals FROM delivery_item_ro
), picked AS (
    SELECT id,
           list_transform([(item -> 'name'), (item -> 'optionName'), (item -> 'saleType'),
                           (totals -> '$.totalPaymentAmount.currency')],
                          lambda v: if(json_type(v) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(v, '$'))) AS texts,
           list_transform([(item -> '$.salePrice.amount'), (totals -> '$.totalPaymentAmount.amount'),
                           (totals -> '$.totalDiscountAmount.amount')],
                          lambda v: if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v AS DOUBLE), NULL)) AS amounts
    FROM documents
)
SELECT id, texts[1] AS item_name, texts[2] AS option_name, texts[3] AS sale_type, amounts[1] AS sale_price,
       amounts[2] AS total_payment, texts[4] AS payment_currency, amounts[3] AS total_discount
FROM picked
