SELECT store_id, sale_date, sales_amount,
    [(code = store_type_code)::INT FOR code IN range(n_types)]
        || [(code = assortment_code)::INT FOR code IN range(n_assortments)]
        || [(code = promo_interval_code)::INT FOR code IN range(n_intervals)]
        || [(code = state_holiday_code)::INT FOR code IN range(n_holidays)] AS one_hot,
    store_freq
FROM encoded_holdout
