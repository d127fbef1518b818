SELECT * EXCLUDE (store_freq) FROM store_traffic
