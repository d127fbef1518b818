SELECT received_on, column_name, sum(n)::BIGINT AS n_present, sum(n_rows - n)::BIGINT AS n_missing,
    CASE WHEN column_name IN ('day_of_week', 'customers') THEN (sum(number * n) // sum(n))::VARCHAR
         ELSE first(cell ORDER BY n DESC, number, cell) END AS fill_value
FROM (
    SELECT *, count(cell) AS n, count(*) AS n_rows
    FROM (
        SELECT received_at::DATE AS received_on,
            unnest(['day_of_week', 'customers', 'promo', 'school_holiday', 'state_holiday']) AS column_name,
            unnest([day_of_week, customers, promo, school_holiday]) AS number,
            unnest([day_of_week, customers, promo, school_holiday]::VARCHAR[] || [state_holiday]) AS cell
        FROM selling_reports
    )
    GROUP BY ALL
)
GROUP BY received_on, column_name
