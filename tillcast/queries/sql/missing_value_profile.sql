WITH texts AS (
    SELECT 'history_days' AS table_name, * FROM (SELECT store_id AS store, COLUMNS(*)::VARCHAR FROM history_days)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (store))))
    UNION ALL SELECT 'holdout_days', * FROM (SELECT store_id AS store, COLUMNS(*)::VARCHAR FROM holdout_days)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (store))))
    UNION ALL SELECT 'planned_days', * FROM (SELECT store_id AS store, COLUMNS(*)::VARCHAR FROM planned_days)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (store))))
    UNION ALL SELECT 'stores', * FROM (SELECT store_id AS store, COLUMNS(*)::VARCHAR FROM stores)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (store))))
),
per_store AS (
    SELECT table_name, column_name, store, count(*) AS n,
        count(*) FILTER (cell IS NULL OR (column_name = 'sales_amount' AND cell IN ('nan', '-nan'))) AS gaps
    FROM texts
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows, sum(gaps)::BIGINT AS n_missing,
    sum(gaps) / sum(n) AS missing_share, count(store) FILTER (gaps = n) AS n_stores_all_missing
FROM per_store
GROUP BY ALL
