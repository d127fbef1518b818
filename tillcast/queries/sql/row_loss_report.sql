SELECT table_name, outcome, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM (
    SELECT table_name, store_id,
        CASE WHEN sales_amount IS NULL OR NOT isfinite(sales_amount) THEN 'no_sales_value'
             WHEN sales_amount <= 0 THEN 'not_positive'
             WHEN store_id IS NULL THEN 'no_store'
             WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
             WHEN store_id NOT IN (SELECT store_id FROM known_history) THEN 'untrained_store'
             ELSE 'used' END AS outcome
    FROM (SELECT 'history_days' AS table_name, * FROM history_days UNION ALL SELECT 'holdout_days', * FROM holdout_days)
)
GROUP BY table_name, outcome
