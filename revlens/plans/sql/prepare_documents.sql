-- Cleaned title-plus-body documents with word and character counts.
WITH d AS (
  SELECT review_id, sentiment,
    trim(regexp_replace(regexp_replace(lower(replace(coalesce(title, '') || ' ' || coalesce(review_text, ''), 'İ', 'i' || chr(775))),
      '<[^>]+>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS clean_doc
  FROM product_reviews
)
SELECT review_id, clean_doc, CAST(CASE WHEN clean_doc = '' THEN 0 ELSE length(clean_doc) - length(replace(clean_doc, ' ', '')) + 1 END AS BIGINT) AS n_words,
       CAST(length(clean_doc) AS BIGINT) AS n_chars, sentiment
FROM d
