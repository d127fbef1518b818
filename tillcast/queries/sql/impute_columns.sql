SELECT * EXCLUDE (origin, filled_from, report_id, received_at, sales_amount, customers)
FROM filled_days
WHERE origin = 'planned'
