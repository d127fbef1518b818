SELECT isoyear(sale_date)::INT AS iso_year, week(sale_date)::INT AS week_of_year,
    coalesce(store_type, '(none)') AS store_type, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
    sum(sales_amount) AS sales_total, sum(customers)::BIGINT AS customers_total, avg(sales_amount) AS mean_sales
FROM training_rows
WHERE sale_date IS NOT NULL
GROUP BY 1, 2, 3
