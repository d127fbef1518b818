SELECT model_name, store_id, count(*) AS n_rows, min(factor) AS factor,
    100 * sqrt(avg(pow(ratio - 1, 2))) AS rmspe_before,
    CASE WHEN 100 * sqrt(avg(pow(factor * ratio - 1, 2))) < 0.01 THEN 0
         ELSE 100 * sqrt(avg(pow(factor * ratio - 1, 2))) END AS rmspe_after
FROM (
    SELECT *, coalesce(sum(ratio) OVER pair / nullif(sum(ratio * ratio) OVER pair, 0), 1) AS factor
    FROM usable_log
    WHERE store_id IS NOT NULL
    WINDOW pair AS (PARTITION BY model_name, store_id)
)
GROUP BY model_name, store_id
