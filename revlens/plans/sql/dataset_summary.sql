-- Position, name and Spark type of each raw review column.
SELECT * FROM (VALUES (1, 'review_id', 'string'), (2, 'product_id', 'string'), (3, 'reviewer_name', 'string'),
  (4, 'rating', 'bigint'), (5, 'title', 'string'), (6, 'review_text', 'string'), (7, 'sentiment', 'string')) AS c(position, column_name, data_type),
  (SELECT CAST(count(*) AS BIGINT) AS n_rows, 7 AS n_columns FROM product_reviews)
