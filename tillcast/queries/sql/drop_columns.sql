SELECT * EXCLUDE (store_id, sale_date, is_open, competition_open_since_month, competition_open_since_year,
                  promo2_since_week, promo2_since_year)
FROM training_rows
