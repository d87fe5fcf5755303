-- First five training rows by Index.
SELECT Index, F1, C FROM training_rows ORDER BY Index LIMIT 5
