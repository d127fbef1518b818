SELECT * FROM (SELECT * EXCLUDE (origin, report_id) FROM feature_rows WHERE origin = 'holdout')
WHERE COLUMNS(*) IS NOT NULL
