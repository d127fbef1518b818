SELECT * FROM filled_stores
