SELECT * EXCLUDE (store_type, assortment, promo2, promo_interval) FROM filled_stores
