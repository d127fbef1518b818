SELECT * FROM categories WHERE column_name <> 'day_of_week'
