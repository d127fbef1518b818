SELECT store_id, customers_total AS history_customers, open_count AS history_days_counted,
    customer_per_day AS history_per_day, holdout_customers, holdout_days_counted,
    floor(holdout_customers / nullif(holdout_days_counted, 0))::BIGINT AS holdout_per_day,
    holdout_per_day / nullif(history_per_day, 0) AS traffic_ratio
FROM store_traffic
JOIN (
    SELECT store_id, sum(customers)::BIGINT AS holdout_customers, count(is_open) AS holdout_days_counted
    FROM filled_days WHERE origin = 'refitted holdout' GROUP BY store_id
) USING (store_id)
