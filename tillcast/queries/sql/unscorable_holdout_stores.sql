SELECT store_id,
    CASE WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
         WHEN store_id IN (SELECT store_id FROM history_days) THEN 'never_sold' ELSE 'no_history' END AS reason,
    count(*) AS n_rows, sum(sales_amount) AS sales_total, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM selling_holdout
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM known_history)
GROUP BY store_id
