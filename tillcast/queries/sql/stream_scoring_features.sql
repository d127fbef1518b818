SELECT * EXCLUDE (origin) FROM feature_rows WHERE origin = 'reports'
