SELECT coalesce(strftime(sale_date, '%Y-%m'), 'none') AS sale_month, count(*) AS n_rows,
    count(DISTINCT store_id) AS n_stores, sum(sales_amount) AS sales_total, sum(customers)::BIGINT AS customers_total
FROM training_rows
GROUP BY 1
