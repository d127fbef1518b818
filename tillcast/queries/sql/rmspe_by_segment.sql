SELECT model_name, segment_kind, coalesce(segment, '(none)') AS segment, count(*) AS n_rows,
    100 * sqrt(avg(squared)) AS rmspe,
    sum(squared) / nullif(sum(sum(squared)) OVER (PARTITION BY model_name, segment_kind), 0) AS error_share
FROM (
    SELECT model_name, pow(ratio - 1, 2) AS squared, unnest(['store_type', 'assortment', 'weekday']) AS segment_kind,
        unnest([store_type, assortment, isodow(sale_date)::VARCHAR]) AS segment
    FROM usable_log JOIN stores USING (store_id)
)
GROUP BY 1, 2, 3
