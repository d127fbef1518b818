SELECT model_name, sale_date, count(ratio) AS n_used, 100 * sqrt(avg(pow(ratio - 1, 2))) AS rmspe
FROM restored_log
GROUP BY ALL
