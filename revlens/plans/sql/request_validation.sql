-- First failed request rule, or null when the request is accepted.
WITH r AS (
  SELECT request_id, received_at, title, review_text,
    regexp_replace(coalesce(review_text, ''),
      '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g') AS stripped,
    trim(regexp_replace(regexp_replace(lower(replace(coalesce(title, '') || ' ' || coalesce(review_text, ''), 'İ', 'i' || chr(775))),
      '<[^>]+>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS doc
  FROM review_requests
), c AS (
  SELECT request_id, received_at,
    CASE WHEN review_text IS NULL THEN 'text_missing'
         WHEN length(review_text) = 0 THEN 'text_empty'
         WHEN length(review_text) > 5000 THEN 'text_too_long'
         WHEN stripped = '' THEN 'text_blank'
         WHEN length(coalesce(title, '')) > 500 THEN 'title_too_long'
         WHEN doc = '' THEN 'no_usable_words' END AS reject_reason
  FROM r
)
SELECT request_id, received_at, reject_reason IS NULL AS accepted, reject_reason FROM c
