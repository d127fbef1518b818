SELECT s.*, customer_per_day FROM filled_stores s JOIN store_traffic USING (store_id)
