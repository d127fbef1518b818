SELECT store_id, customers_total FROM store_traffic
