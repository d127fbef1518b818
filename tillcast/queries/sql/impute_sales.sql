SELECT * EXCLUDE (origin, filled_from, report_id, received_at) FROM filled_days WHERE origin = 'history'
