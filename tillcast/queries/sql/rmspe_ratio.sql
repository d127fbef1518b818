SELECT store_id, count(ratio) AS n_used, sqrt(avg(pow(ratio - 1, 2))) AS rmspe_ratio
FROM restored_log
WHERE isfinite(actual_sales) AND actual_sales > 0
GROUP BY store_id
