SELECT * FROM store_traffic
