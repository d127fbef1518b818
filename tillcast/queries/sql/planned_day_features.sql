SELECT * EXCLUDE (origin, report_id, sales_amount, customers) FROM feature_rows WHERE origin = 'planned'
