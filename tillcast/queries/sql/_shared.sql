-- Named subqueries that the other statements in this folder build on. DuckDB runs only those that are used.
WITH
selling_history AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(state_holiday, '0+([.]0+)?') THEN '0' ELSE state_holiday END AS state_holiday)
    FROM history_days
    WHERE isfinite(sales_amount) AND sales_amount > 0
),
selling_holdout AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(state_holiday, '0+([.]0+)?') THEN '0' ELSE state_holiday END AS state_holiday)
    FROM holdout_days
    WHERE isfinite(sales_amount) AND sales_amount > 0
),
selling_reports AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match(state_holiday, '0+([.]0+)?') THEN '0' ELSE state_holiday END AS state_holiday)
    FROM day_reports
    WHERE isfinite(sales_amount) AND sales_amount > 0
),
clean_planned AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(state_holiday, '0+([.]0+)?') THEN '0' ELSE state_holiday END AS state_holiday)
    FROM planned_days
),
known_history AS (SELECT * FROM selling_history JOIN stores USING (store_id)),
known_holdout AS (SELECT * FROM selling_holdout JOIN stores USING (store_id)),

-- Filling
history_fills AS (
    SELECT trunc(avg(day_of_week))::BIGINT AS day_of_week, trunc(avg(customers))::BIGINT AS customers,
        (SELECT promo FROM selling_history WHERE promo IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS promo,
        (SELECT school_holiday FROM selling_history WHERE school_holiday IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS school_holiday,
        (SELECT state_holiday FROM selling_history WHERE state_holiday IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS state_holiday
    FROM selling_history
),
holdout_fills AS (
    SELECT trunc(avg(day_of_week))::BIGINT AS day_of_week, trunc(avg(customers))::BIGINT AS customers,
        (SELECT promo FROM selling_holdout WHERE promo IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS promo,
        (SELECT school_holiday FROM selling_holdout WHERE school_holiday IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS school_holiday,
        (SELECT state_holiday FROM selling_holdout WHERE state_holiday IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS state_holiday
    FROM selling_holdout
),
filled_stores AS (
    SELECT * REPLACE (
        coalesce(competition_distance, trunc(avg(competition_distance) OVER ())::BIGINT) AS competition_distance,
        coalesce(competition_open_since_month, trunc(avg(competition_open_since_month) OVER ())::BIGINT)
            AS competition_open_since_month,
        coalesce(competition_open_since_year, trunc(avg(competition_open_since_year) OVER ())::BIGINT)
            AS competition_open_since_year,
        coalesce(promo2_since_week, trunc(avg(promo2_since_week) OVER ())::BIGINT) AS promo2_since_week,
        coalesce(promo2_since_year, trunc(avg(promo2_since_year) OVER ())::BIGINT) AS promo2_since_year,
        coalesce(promo_interval, (SELECT promo_interval FROM stores WHERE promo_interval IS NOT NULL
                                  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS promo_interval)
    FROM stores
),
filled_days AS (
    SELECT d.* REPLACE (
        coalesce(d.day_of_week, f.day_of_week) AS day_of_week,
        coalesce(d.customers, f.customers) AS customers,
        coalesce(d.promo, f.promo) AS promo,
        coalesce(d.school_holiday, f.school_holiday) AS school_holiday,
        coalesce(d.state_holiday, f.state_holiday) AS state_holiday)
    FROM (
        SELECT 'history' AS origin, 'history' AS filled_from, * FROM selling_history
        UNION ALL BY NAME SELECT 'holdout' AS origin, 'history' AS filled_from, * FROM selling_holdout
        UNION ALL BY NAME SELECT 'refitted holdout' AS origin, 'holdout' AS filled_from, * FROM selling_holdout
        UNION ALL BY NAME SELECT 'planned' AS origin, 'history' AS filled_from, * FROM clean_planned
        UNION ALL BY NAME SELECT 'reports' AS origin, 'history' AS filled_from, * FROM selling_reports
    ) d
    JOIN (
        SELECT 'history' AS filled_from, * FROM history_fills
        UNION ALL SELECT 'holdout', * FROM holdout_fills
    ) f USING (filled_from)
),

-- Features
training_rows AS (
    SELECT * EXCLUDE (origin, filled_from, report_id, received_at)
    FROM filled_days JOIN filled_stores USING (store_id)
    WHERE origin = 'history'
),
store_traffic AS (
    SELECT store_id, count(*) AS n_rows, sum(customers)::BIGINT AS customers_total, count(is_open) AS open_count,
        floor(sum(customers) / nullif(count(is_open), 0))::BIGINT AS customer_per_day,
        count(*) / sum(count(*)) OVER () AS store_freq
    FROM training_rows
    GROUP BY store_id
),
vocabulary AS (
    SELECT list_sort(list_distinct(list(DISTINCT store_type))) AS store_types,
        list_sort(list_distinct(list(DISTINCT assortment))) AS assortments,
        list_sort(list_distinct(list(DISTINCT promo_interval))) AS promo_intervals,
        list_sort(list_distinct(list(DISTINCT state_holiday))) AS state_holidays
    FROM training_rows
),
feature_rows AS (
    SELECT origin, report_id, store_id, sale_date, day_of_week, sales_amount, customers, promo, school_holiday,
        competition_distance, promo2, customer_per_day,
        12 * (year(sale_date) - competition_open_since_year) + month(sale_date) - competition_open_since_month
            AS competition_open,
        12 * (year(sale_date) - promo2_since_year) + (week(sale_date) - promo2_since_week) / 4 AS promo_open,
        week(sale_date) AS week_of_year,
        [(store_type IS NOT DISTINCT FROM v)::INT FOR v IN store_types]
            || [(assortment IS NOT DISTINCT FROM v)::INT FOR v IN assortments]
            || [(promo_interval IS NOT DISTINCT FROM v)::INT FOR v IN promo_intervals]
            || [(state_holiday IS NOT DISTINCT FROM v)::INT FOR v IN state_holidays] AS one_hot,
        store_freq
    FROM filled_days JOIN filled_stores USING (store_id) JOIN store_traffic USING (store_id), vocabulary
),
matrix_rows AS (
    SELECT origin, store_id, sale_date, sales_amount AS label,
        [day_of_week, customers, promo, school_holiday, competition_distance,
         coalesce(f.promo2, m.promo2, 0), coalesce(f.customer_per_day, m.customer_per_day, 0),
         coalesce(f.competition_open, m.competition_open, 0), coalesce(f.promo_open, m.promo_open, 0),
         coalesce(f.week_of_year, m.week_of_year, 0)]::DOUBLE[] || one_hot::DOUBLE[] || [store_freq] AS features
    FROM feature_rows f, (
        SELECT avg(promo2) AS promo2, avg(customer_per_day) AS customer_per_day,
            avg(competition_open) AS competition_open, avg(promo_open) AS promo_open,
            avg(week_of_year) AS week_of_year
        FROM feature_rows WHERE origin = 'history'
    ) m
),

-- Encoders, fitted on the unfilled history
overall AS (SELECT count(*) AS n_all, avg(sales_amount) AS mean_sales FROM known_history),
categories AS (
    SELECT column_name, category, count(*) AS n_rows,
        row_number() OVER (PARTITION BY column_name ORDER BY min(number), category) - 1 AS label_code,
        count(*) / min(n_all) AS row_share,
        (avg(sales_amount) - min(mean_sales)) / (1 + exp(1 - count(*))) + min(mean_sales) AS target_value
    FROM (
        SELECT sales_amount,
            unnest(['store_id', 'day_of_week', 'store_type', 'assortment', 'promo_interval', 'state_holiday'])
                AS column_name,
            unnest([store_id::VARCHAR, day_of_week::VARCHAR, store_type, assortment, promo_interval, state_holiday])
                AS category,
            unnest([store_id, day_of_week]) AS number
        FROM known_history
    ), overall
    WHERE category IS NOT NULL
    GROUP BY column_name, category
),
encoded_holdout AS (
    SELECT store_id, sale_date, sales_amount,
        coalesce(s.label_code, -1) AS store_code, coalesce(t.label_code, -1) AS store_type_code,
        coalesce(a.label_code, -1) AS assortment_code, coalesce(p.label_code, -1) AS promo_interval_code,
        coalesce(h.label_code, -1) AS state_holiday_code, coalesce(s.row_share, 0) AS store_freq,
        coalesce(s.target_value, mean_sales) AS store_target,
        coalesce(t.target_value, mean_sales) AS store_type_target,
        coalesce(d.target_value, mean_sales) AS day_of_week_target,
        coalesce(h.target_value, mean_sales) AS state_holiday_target,
        sizes.*
    FROM known_holdout
    LEFT JOIN categories s ON s.column_name = 'store_id' AND s.category = store_id::VARCHAR
    LEFT JOIN categories d ON d.column_name = 'day_of_week' AND d.category = day_of_week::VARCHAR
    LEFT JOIN categories t ON t.column_name = 'store_type' AND t.category = store_type
    LEFT JOIN categories a ON a.column_name = 'assortment' AND a.category = assortment
    LEFT JOIN categories p ON p.column_name = 'promo_interval' AND p.category = promo_interval
    LEFT JOIN categories h ON h.column_name = 'state_holiday' AND h.category = state_holiday,
    overall, (
        SELECT count(DISTINCT store_id) AS n_stores, count(DISTINCT store_type) AS n_types,
            count(DISTINCT assortment) AS n_assortments, count(DISTINCT promo_interval) AS n_intervals,
            count(DISTINCT state_holiday) AS n_holidays
        FROM known_history
    ) sizes
),

-- Feeds
winning_reports AS (
    SELECT * FROM day_reports
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, sale_date ORDER BY received_at DESC, report_id DESC) = 1
),
merged_history AS (
    SELECT *, NULL::BIGINT AS report_id, 'kept' AS outcome
    FROM history_days ANTI JOIN winning_reports USING (store_id, sale_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at),
        CASE WHEN EXISTS (SELECT 1 FROM history_days h WHERE h.store_id = w.store_id AND h.sale_date = w.sale_date)
             THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM winning_reports w
),

-- Logged forecasts
restored_log AS (
    SELECT * EXCLUDE (p), CASE WHEN isfinite(p) THEN p END AS predicted_sales,
        CASE WHEN isfinite(p) AND isfinite(actual_sales) AND actual_sales > 0 THEN p / actual_sales END AS ratio
    FROM (
        SELECT *, CASE target_scale WHEN 'identity' THEN predicted WHEN 'log' THEN exp(predicted)
                      WHEN 'log2' THEN pow(2, predicted) WHEN 'log1p' THEN exp(predicted) - 1 END AS p
        FROM forecast_log
    )
),
usable_log AS (SELECT * FROM restored_log WHERE ratio IS NOT NULL),

-- Delivered files
split_lines AS (
    SELECT kind, file_id, line_no, line_text,
        CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
            [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
             FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM (
        SELECT kind, file_id, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT kind, file_id, string_split_regex(coalesce(csv_text, ''), '\r?\n') AS lines
            FROM (SELECT 'days' AS kind, * FROM day_files UNION ALL SELECT 'stores', * FROM store_files)
        )
    )
),
data_lines AS (
    SELECT kind, file_id, l.line_no, l.fields, h.fields AS header,
        coalesce(len(l.fields) = len(h.fields), false) AS well_shaped
    FROM split_lines l JOIN split_lines h USING (kind, file_id)
    WHERE h.line_no = 1 AND l.line_no > 1 AND l.line_text <> ''
),
day_records AS (
    SELECT file_id, line_no,
        try_cast(whole[1] AS BIGINT) AS store_id,
        CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v[2] >= '0001'
             THEN try_cast(v[2] AS DATE) END AS sale_date,
        try_cast(whole[3] AS BIGINT) AS day_of_week,
        CASE WHEN regexp_full_match(v[4], '-?[0-9]+([.][0-9]+)?') THEN try_cast(v[4] AS DOUBLE) END AS sales_amount,
        try_cast(whole[5] AS BIGINT) AS customers, try_cast(whole[6] AS INT) AS is_open,
        try_cast(whole[7] AS INT) AS promo, v[8] AS state_holiday, try_cast(whole[9] AS INT) AS school_holiday,
        CASE WHEN NOT well_shaped THEN 'bad_shape'
             WHEN v[2] IS NOT NULL AND sale_date IS NULL THEN 'bad_date'
             WHEN list_count([v[1], v[3], v[4], v[5], v[6], v[7], v[9]])
                  > list_count([store_id, day_of_week, sales_amount, customers, is_open, promo, school_holiday])
             THEN 'bad_number' ELSE 'accepted' END AS outcome
    FROM (
        SELECT file_id, line_no, well_shaped,
            [fields[list_position(header, name)] FOR name IN
             ['Store', 'Date', 'DayOfWeek', 'Sales', 'Customers', 'Open', 'Promo', 'StateHoliday', 'SchoolHoliday']
            ] AS v,
            [regexp_extract(t, '^(-?[0-9]+)([.]0+)?$', 1) FOR t IN v] AS whole
        FROM data_lines WHERE kind = 'days'
    )
)
