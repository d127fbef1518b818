SELECT * FROM holdout_days WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(sales_amount)
