-- Rows and columns of the training table.
SELECT count(*) AS rows, (SELECT count(*) FROM (DESCRIBE training_rows)) AS columns FROM training_rows
