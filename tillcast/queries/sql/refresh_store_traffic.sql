SELECT store_id, coalesce(n_rows, 0) AS n_rows_before, coalesce(n_after, 0) AS n_rows_after,
    customer_per_day AS customer_per_day_before, per_day_after AS customer_per_day_after
FROM store_traffic
FULL JOIN (
    SELECT store_id, count(*) AS n_after, floor(sum(filled) / nullif(count(is_open), 0))::BIGINT AS per_day_after
    FROM (
        SELECT store_id, is_open, coalesce(customers, trunc(avg(customers) OVER ())::BIGINT) AS filled
        FROM merged_history WHERE isfinite(sales_amount) AND sales_amount > 0
    ) SEMI JOIN stores USING (store_id)
    GROUP BY store_id
) USING (store_id)
