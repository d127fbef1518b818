SELECT store_id, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (sale_date IS NULL), 0)::BIGINT AS n_undated,
    min(sale_date) AS first_date, max(sale_date) AS last_date, count(sale_date) AS n_days,
    count(sale_date) FILTER (n > 1) AS n_repeated_days,
    coalesce(max(sale_date) - min(sale_date) + 1 - count(sale_date), 0) AS n_missing_days,
    coalesce(max(next_date - sale_date - 1), 0) AS longest_gap_days
FROM (
    SELECT store_id, sale_date, count(*) AS n,
        lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS next_date
    FROM history_days
    WHERE store_id IS NOT NULL
    GROUP BY store_id, sale_date
)
GROUP BY store_id
