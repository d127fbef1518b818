SELECT store_id, sale_date, sales_amount,
    n_stores + n_types + n_assortments + n_intervals + n_holidays AS n_indicators,
    [p FOR p IN [nullif(store_code, -1),
                 nullif(store_type_code, -1) + n_stores,
                 nullif(assortment_code, -1) + n_stores + n_types,
                 nullif(promo_interval_code, -1) + n_stores + n_types + n_assortments,
                 nullif(state_holiday_code, -1) + n_stores + n_types + n_assortments + n_intervals]
     IF p IS NOT NULL] AS hot_positions
FROM encoded_holdout
