WITH scored AS (
    SELECT sales_amount, mean_sales, store_mean, cell_mean
    FROM selling_holdout
    JOIN (SELECT store_id, avg(sales_amount) AS store_mean FROM known_history GROUP BY ALL) USING (store_id)
    LEFT JOIN (SELECT store_id, day_of_week, promo, avg(sales_amount) AS cell_mean FROM known_history GROUP BY ALL)
        USING (store_id, day_of_week, promo),
    overall
)
SELECT unnest(['overall', 'store', 'store_weekday_promo']) AS baseline, count(*) AS n_scored,
    unnest([0, 0, count(*) - count(cell_mean)]) AS n_fallback,
    100 * sqrt(unnest([avg(pow(mean_sales / sales_amount - 1, 2)), avg(pow(store_mean / sales_amount - 1, 2)),
                       avg(pow(coalesce(cell_mean, store_mean) / sales_amount - 1, 2))])) AS rmspe
FROM scored
