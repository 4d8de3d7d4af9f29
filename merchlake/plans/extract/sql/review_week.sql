-- The business days of the review week.
SELECT DATE '2026-03-23' + range::INT AS review_day FROM range(7)
