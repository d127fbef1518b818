SELECT file_id, count(outcome) AS n_lines, count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape, count(*) FILTER (outcome = 'bad_date') AS n_bad_date,
    count(*) FILTER (outcome = 'bad_number') AS n_bad_number, missing_columns
FROM (
    SELECT file_id, coalesce(array_to_string([name FOR name IN
        ['Store', 'Date', 'DayOfWeek', 'Sales', 'Customers', 'Open', 'Promo', 'StateHoliday', 'SchoolHoliday']
        IF list_position(fields, name) IS NULL], ','), '') AS missing_columns
    FROM split_lines
    WHERE kind = 'days' AND line_no = 1
)
LEFT JOIN day_records USING (file_id)
GROUP BY file_id, missing_columns
