SELECT store_id, sale_date, coalesce(d.day_of_week, f.day_of_week) AS day_of_week, sales_amount,
    coalesce(d.customers, f.customers) AS customers, is_open, coalesce(d.promo, f.promo) AS promo,
    coalesce(d.state_holiday, f.state_holiday) AS state_holiday,
    coalesce(d.school_holiday, f.school_holiday) AS school_holiday,
    (d.day_of_week IS NULL)::INT + (d.customers IS NULL)::INT + (d.promo IS NULL)::INT
        + (d.state_holiday IS NULL)::INT + (d.school_holiday IS NULL)::INT AS n_filled
FROM selling_history d, history_fills f
