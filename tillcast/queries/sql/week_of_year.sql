SELECT store_id, sale_date, isoyear(sale_date)::INT AS iso_year, week(sale_date) AS week_of_year FROM history_days
