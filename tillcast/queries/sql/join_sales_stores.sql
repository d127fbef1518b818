SELECT * FROM training_rows
