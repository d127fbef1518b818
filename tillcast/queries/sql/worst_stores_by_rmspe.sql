SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY round(rmspe, 6) DESC, store_id))::INT AS rank_no,
    * EXCLUDE (model_name)
FROM (
    SELECT model_name, store_id, store_type, count(*) AS n_rows, 100 * sqrt(avg(pow(ratio - 1, 2))) AS rmspe,
        avg(ratio) AS mean_ratio
    FROM usable_log JOIN stores USING (store_id)
    GROUP BY ALL
)
QUALIFY rank_no <= 20
