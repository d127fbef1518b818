SELECT * EXCLUDE (origin) FROM matrix_rows WHERE origin = 'holdout'
