SELECT (generate_subscripts(names, 1) - 1)::INT AS position_no, unnest(names) AS feature_name,
    unnest([CASE WHEN i = 2 THEN 'label' WHEN i > 11 AND i < len(names) THEN 'indicator' ELSE 'number' END
            FOR i IN generate_series(1, len(names))]) AS feature_kind
FROM (
    SELECT ['day_of_week', 'sales_amount', 'customers', 'promo', 'school_holiday', 'competition_distance', 'promo2',
            'customer_per_day', 'competition_open', 'promo_open', 'week_of_year']
        || ['store_type_' || v FOR v IN store_types] || ['assortment_' || v FOR v IN assortments]
        || ['promo_interval_' || v FOR v IN promo_intervals] || ['state_holiday_' || v FOR v IN state_holidays]
        || ['store_freq'] AS names
    FROM vocabulary
)
