SELECT store_id, sale_date, day_of_week, state_holiday,
    nullif(count(store_id) OVER (PARTITION BY store_id), 0) / count(*) OVER () AS store_freq,
    nullif(count(day_of_week) OVER (PARTITION BY day_of_week), 0) / count(*) OVER () AS day_of_week_freq,
    nullif(count(state_holiday) OVER (PARTITION BY state_holiday), 0) / count(*) OVER () AS state_holiday_freq
FROM selling_history
