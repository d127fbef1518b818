SELECT spelling, count(*) AS n_rows,
    CASE WHEN regexp_full_match(spelling, '0+([.]0+)?') THEN '0' ELSE spelling END AS state_holiday
FROM (SELECT state_holiday AS spelling FROM history_days)
GROUP BY spelling
