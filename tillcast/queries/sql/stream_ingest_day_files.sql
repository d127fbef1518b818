SELECT sale_date, count(*) AS n_rows, count(DISTINCT file_id) AS n_files, count(DISTINCT store_id) AS n_stores,
    count(*) FILTER (isfinite(sales_amount) AND sales_amount > 0) AS n_selling,
    coalesce(sum(sales_amount) FILTER (isfinite(sales_amount) AND sales_amount > 0), 0) AS sales_total
FROM day_records
WHERE outcome = 'accepted' AND sale_date IS NOT NULL
GROUP BY sale_date
