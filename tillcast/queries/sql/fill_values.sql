WITH cells AS (
    SELECT table_name,
        unnest(['day_of_week', 'customers', 'promo', 'school_holiday', 'state_holiday']) AS column_name,
        unnest([day_of_week, customers, promo, school_holiday]::VARCHAR[] || [state_holiday]) AS cell
    FROM (
        SELECT 'history_days' AS table_name, * FROM selling_history
        UNION ALL SELECT 'holdout_days', * FROM selling_holdout
    )
    UNION ALL
    SELECT 'stores',
        unnest(['competition_distance', 'competition_open_since_month', 'competition_open_since_year',
                'promo2_since_week', 'promo2_since_year', 'promo_interval']),
        unnest([competition_distance, competition_open_since_month, competition_open_since_year,
                promo2_since_week, promo2_since_year]::VARCHAR[] || [promo_interval])
    FROM stores
),
counted AS (
    SELECT *, count(cell) AS n, count(*) AS n_rows,
        CASE WHEN column_name NOT IN ('state_holiday', 'promo_interval') THEN try_cast(cell AS BIGINT) END AS number
    FROM cells
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name,
    CASE WHEN column_name IN ('promo', 'school_holiday', 'state_holiday', 'promo_interval')
         THEN 'mode' ELSE 'mean' END AS strategy,
    sum(n)::BIGINT AS n_present, sum(n_rows - n)::BIGINT AS n_missing,
    CASE strategy WHEN 'mode' THEN first(cell ORDER BY n DESC, number, cell)
         ELSE (sum(number * n) // sum(n))::VARCHAR END AS fill_value
FROM counted
GROUP BY table_name, column_name
