SELECT store_id,
    coalesce(store_type, (SELECT store_type FROM stores WHERE store_type IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS store_type,
    coalesce(assortment, (SELECT assortment FROM stores WHERE assortment IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS assortment,
    coalesce(promo2, (SELECT promo2 FROM stores WHERE promo2 IS NOT NULL
                      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS promo2,
    promo_interval
FROM filled_stores
