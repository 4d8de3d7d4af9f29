-- Payments with their orders, lines, products and countries.
-- uses: paid_lines_by_payment
SELECT * EXCLUDE (payment_id) FROM paid_lines_by_payment
