SELECT date_text, count(*) AS n_lines,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
         THEN try_cast(date_text AS DATE) END AS sale_date
FROM (SELECT fields[list_position(header, 'Date')] AS date_text FROM data_lines WHERE kind = 'days')
GROUP BY date_text
