-- The shared cleaning of each review body. Capital dotted I lower-cases to
-- i plus a combining dot (U+0307), as in full Unicode case mapping.
SELECT review_id,
  trim(regexp_replace(regexp_replace(lower(replace(coalesce(review_text, ''), 'İ', 'i' || chr(775))), '<[^>]+>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS clean_text
FROM product_reviews
