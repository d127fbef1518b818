SELECT store_id, sale_date, promo2_since_year, promo2_since_week, promo_open
FROM feature_rows JOIN filled_stores USING (store_id)
WHERE origin = 'history'
