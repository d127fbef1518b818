SELECT store_id, sale_date, sales_amount, store_code, store_freq, store_target FROM encoded_holdout
