SELECT store_id, sale_date, competition_open_since_year, competition_open_since_month, competition_open
FROM feature_rows JOIN filled_stores USING (store_id)
WHERE origin = 'history'
