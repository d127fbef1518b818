SELECT * EXCLUDE (v)
FROM (
    SELECT try_cast(whole[1] AS BIGINT) AS store_id, v[8] AS store_type, v[9] AS assortment,
        try_cast(whole[2] AS BIGINT) AS competition_distance,
        try_cast(whole[3] AS BIGINT) AS competition_open_since_month,
        try_cast(whole[4] AS BIGINT) AS competition_open_since_year, try_cast(whole[5] AS INT) AS promo2,
        try_cast(whole[6] AS BIGINT) AS promo2_since_week, try_cast(whole[7] AS BIGINT) AS promo2_since_year,
        v[10] AS promo_interval, file_id, line_no, v
    FROM (
        SELECT file_id, line_no,
            [fields[list_position(header, name)] FOR name IN
             ['Store', 'CompetitionDistance', 'CompetitionOpenSinceMonth', 'CompetitionOpenSinceYear', 'Promo2',
              'Promo2SinceWeek', 'Promo2SinceYear', 'StoreType', 'Assortment', 'PromoInterval']] AS v,
            [regexp_extract(t, '^(-?[0-9]+)([.]0+)?$', 1) FOR t IN v] AS whole
        FROM data_lines
        WHERE kind = 'stores' AND well_shaped
    )
)
WHERE store_id IS NOT NULL
    AND list_count(v[1:7]) = list_count([store_id, competition_distance, competition_open_since_month,
                                         competition_open_since_year, promo2, promo2_since_week, promo2_since_year])
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY file_id DESC, line_no DESC) = 1
