SELECT DISTINCT model_name, (sale_date - issued_on)::INT AS days_ahead, count(*) OVER this_far AS n_rows,
    100 * sqrt(avg(pow(ratio - 1, 2)) OVER this_far) AS rmspe,
    100 * sqrt(avg(pow(ratio - 1, 2)) OVER (PARTITION BY model_name ORDER BY sale_date - issued_on)) AS rmspe_within
FROM usable_log
WHERE sale_date >= issued_on
WINDOW this_far AS (PARTITION BY model_name, sale_date - issued_on)
