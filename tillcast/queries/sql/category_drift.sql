SELECT column_name, category, count(*) FILTER (in_history) AS n_history,
    count(*) FILTER (NOT in_history) AS n_holdout,
    count(*) FILTER (in_history) / nullif((SELECT count(*) FROM known_history), 0) AS history_share,
    count(*) FILTER (NOT in_history) / nullif((SELECT count(*) FROM known_holdout), 0) AS holdout_share,
    CASE WHEN n_history = 0 THEN 'new' WHEN n_holdout = 0 THEN 'absent' ELSE 'shared' END AS status
FROM (
    SELECT in_history, unnest(['store_type', 'assortment', 'promo_interval', 'state_holiday']) AS column_name,
        unnest([store_type, assortment, promo_interval, state_holiday]) AS category
    FROM (SELECT true AS in_history, * FROM known_history UNION ALL SELECT false, * FROM known_holdout)
)
WHERE category IS NOT NULL
GROUP BY column_name, category
