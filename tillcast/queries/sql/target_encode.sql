SELECT store_id, sale_date, sales_amount, store_target, store_type_target, day_of_week_target, state_holiday_target
FROM encoded_holdout
