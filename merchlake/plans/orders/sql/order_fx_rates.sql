-- Each order's exchange rate and converted payment.
SELECT id AS order_id, payment_currency,
       CASE payment_currency
           WHEN 'KRW' THEN '1'
           WHEN 'JPY' THEN nullif(regexp_extract(exchange_rates, '100JPY/KRW=([0-9.]+)', 1), '')
           WHEN 'USD' THEN nullif(regexp_extract(exchange_rates, 'USD/KRW=([0-9.]+)', 1), '')
           ELSE payment_currency
       END AS exchange_rate,
       (try_cast(exchange_rate AS DECIMAL(20, 10)) * if(payment_currency = 'JPY', 0.01, 1.00))::TEXT::DOUBLE AS krw_per_unit,
       (payment_amount * krw_per_unit::TEXT::DECIMAL(20, 12))::TEXT::DOUBLE AS converted_amount
FROM orders_ro
