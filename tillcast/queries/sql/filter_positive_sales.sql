SELECT * FROM history_days WHERE isfinite(sales_amount) AND sales_amount > 0
