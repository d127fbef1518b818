SELECT table_name, rule_name, count(*) AS n_rows, count(*) FILTER (broken) AS n_violations,
    count(DISTINCT store_id) FILTER (broken) AS n_stores
FROM (
    SELECT table_name, store_id,
        unnest(['wrong_weekday', 'negative_sales', 'negative_customers', 'sold_while_shut', 'open_without_sales',
                'odd_flag']) AS rule_name,
        unnest([day_of_week <> isodow(sale_date), sales_amount < 0, customers < 0,
                is_open = 0 AND isfinite(sales_amount) AND sales_amount > 0, is_open = 1 AND sales_amount = 0,
                is_open NOT IN (0, 1) OR promo NOT IN (0, 1) OR school_holiday NOT IN (0, 1)]) AS broken
    FROM (SELECT 'history_days' AS table_name, * FROM history_days UNION ALL SELECT 'holdout_days', * FROM holdout_days)
)
GROUP BY ALL
