SELECT column_name, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM selling_history) AS row_share
FROM (
    SELECT unnest(['store_id', 'day_of_week', 'state_holiday']) AS column_name,
        unnest([store_id::VARCHAR, day_of_week::VARCHAR, state_holiday]) AS category
    FROM selling_history
)
WHERE category IS NOT NULL
GROUP BY column_name, category
