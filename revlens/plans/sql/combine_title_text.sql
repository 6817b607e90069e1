-- Title, one space, body; stripped of Unicode whitespace (White_Space plus U+001C..U+001F) at both ends.
SELECT review_id,
  regexp_replace(coalesce(title, '') || ' ' || coalesce(review_text, ''),
    '^[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS combined
FROM product_reviews
