SELECT *, avg(uplift) OVER (PARTITION BY store_type) AS type_uplift
FROM (
    SELECT store_id, store_type, count(*) FILTER (promo = 1) AS n_promo, count(*) FILTER (promo = 0) AS n_plain,
        avg(sales_amount) FILTER (promo = 1) AS promo_mean, avg(sales_amount) FILTER (promo = 0) AS plain_mean,
        promo_mean / plain_mean AS uplift
    FROM known_history
    GROUP BY store_id, store_type
    HAVING n_promo > 0 AND n_plain > 0
)
