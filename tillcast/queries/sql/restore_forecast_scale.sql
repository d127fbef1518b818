SELECT store_id, sale_date, model_name, predicted_sales, 100 * ratio AS percent_of_actual FROM restored_log
