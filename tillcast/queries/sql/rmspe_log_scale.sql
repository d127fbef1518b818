SELECT target_scale, count(ratio) AS n_used, 100 * sqrt(avg(pow(ratio - 1, 2))) AS rmspe
FROM restored_log
WHERE target_scale IN ('log', 'log2', 'log1p')
GROUP BY target_scale
