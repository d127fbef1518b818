WITH labels AS (
    SELECT unnest(['identity', 'log', 'log2', 'log1p']) AS target_scale,
        unnest([sales_amount, ln(sales_amount), log2(sales_amount), ln(1 + sales_amount)]) AS y
    FROM selling_history
)
SELECT target_scale, count(y) AS n_rows, min(y) AS min_label, max(y) AS max_label, avg(y) AS mean_label,
    stddev_pop(y) AS stddev_label,
    CASE WHEN min(y) < max(y) THEN avg(pow(y - centre, 3)) / pow(stddev_pop(y), 3) END AS skew_label
FROM (SELECT unnest(['identity', 'log', 'log2', 'log1p']) AS target_scale)
LEFT JOIN (SELECT *, avg(y) OVER (PARTITION BY target_scale) AS centre FROM labels) USING (target_scale)
GROUP BY target_scale
