SELECT store_id, sale_date, sales_amount AS identity_label, ln(sales_amount) AS log_label,
    log2(sales_amount) AS log2_label, ln(1 + sales_amount) AS log1p_label
FROM selling_history
