SELECT store_id, n_rows, open_count FROM store_traffic
