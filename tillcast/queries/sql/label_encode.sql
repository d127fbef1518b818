SELECT store_id, sale_date, sales_amount, store_code, store_type_code, promo_interval_code, state_holiday_code
FROM encoded_holdout
