SELECT store_id, sale_date, customers, customer_per_day FROM selling_history JOIN store_traffic USING (store_id)
