SELECT model_name, target_scale, count(*) AS n_rows, count(predicted_sales) AS n_restored,
    min(predicted_sales) AS least_sales, max(predicted_sales) AS greatest_sales
FROM restored_log
GROUP BY ALL
