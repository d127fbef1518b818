SELECT store_id, len(ranked) AS n_models, ranked[1].model_name AS best_model, ranked[1].rmspe AS best_rmspe,
    ranked[1].n_rows AS best_n_rows, ranked[2].model_name AS second_model, ranked[2].rmspe AS second_rmspe
FROM (
    SELECT store_id, list(measured ORDER BY round(rmspe, 6), model_name) AS ranked
    FROM (
        SELECT store_id, model_name, count(*) AS n_rows, 100 * sqrt(avg(pow(ratio - 1, 2))) AS rmspe
        FROM usable_log WHERE store_id IS NOT NULL GROUP BY ALL
    ) measured
    GROUP BY store_id
)
