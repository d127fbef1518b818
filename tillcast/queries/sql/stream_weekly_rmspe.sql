SELECT model_name, date_trunc('week', sale_date)::DATE AS week_start, count(ratio) AS n_used,
    count(*) - count(ratio) AS n_skipped, 100 * sqrt(avg(pow(ratio - 1, 2))) AS rmspe
FROM restored_log
WHERE sale_date IS NOT NULL
GROUP BY ALL
