SELECT * EXCLUDE (origin, report_id)
    REPLACE (count(*) OVER (PARTITION BY store_id) / count(*) OVER () AS store_freq)
FROM feature_rows
WHERE origin = 'refitted holdout'
