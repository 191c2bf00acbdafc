-- The class scores that are probabilities.
SELECT * FROM class_scores WHERE NOT isnan(pred) AND pred BETWEEN 0 AND 1
