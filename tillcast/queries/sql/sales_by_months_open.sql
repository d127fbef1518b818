SELECT feature_name, floor(months)::BIGINT AS months_open, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
    avg(sales_index) AS mean_index
FROM (
    SELECT store_id, sales_index, unnest(['competition_open', 'promo_open']) AS feature_name,
        unnest([12 * (year(sale_date) - competition_open_since_year) + month(sale_date) - competition_open_since_month,
                12 * (year(sale_date) - promo2_since_year) + (week(sale_date) - promo2_since_week) / 4]) AS months
    FROM (SELECT *, sales_amount / avg(sales_amount) OVER (PARTITION BY store_id) AS sales_index FROM known_history)
)
WHERE months IS NOT NULL
GROUP BY 1, 2
