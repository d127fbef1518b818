SELECT store_id, sale_date, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS month_no FROM history_days
