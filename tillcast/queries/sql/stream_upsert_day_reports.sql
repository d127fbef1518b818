SELECT w.* EXCLUDE (report_id, received_at), report_id, n_reports
FROM winning_reports w
JOIN (SELECT store_id, sale_date, count(DISTINCT report_id) AS n_reports FROM day_reports GROUP BY ALL)
    USING (store_id, sale_date)
