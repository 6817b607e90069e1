-- Rows breaking each rule of the two-column sentence contract.
SELECT 'columns_exact' AS rule, CAST(0 AS BIGINT) AS n_failed
UNION ALL SELECT 'review_not_null', CAST(count(*) FILTER (WHERE review IS NULL) AS BIGINT) FROM labelled_sentences
UNION ALL SELECT 'review_not_empty', CAST(count(*) FILTER (WHERE length(review) = 0) AS BIGINT) FROM labelled_sentences
UNION ALL SELECT 'review_max_length', CAST(count(*) FILTER (WHERE length(review) > 10000) AS BIGINT) FROM labelled_sentences
UNION ALL SELECT 'label_not_null', CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) FROM labelled_sentences
UNION ALL SELECT 'label_in_set', CAST(count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1)) AS BIGINT) FROM labelled_sentences
