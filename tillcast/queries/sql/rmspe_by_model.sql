SELECT model_name, count(ratio) AS n_used, count(*) - count(ratio) AS n_skipped,
    sqrt(avg(pow(ratio - 1, 2))) AS rmspe_ratio, 100 * rmspe_ratio AS rmspe_percent, avg(ratio) AS mean_ratio
FROM restored_log
GROUP BY model_name
