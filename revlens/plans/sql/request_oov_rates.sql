-- Share of each request's cleaned word occurrences not in the production vocabulary.
WITH vocab AS (
  SELECT DISTINCT term FROM model_terms
  WHERE model_version = (SELECT model_version FROM deployed_models WHERE stage = 'production')
), r AS (
  SELECT row_number() OVER () AS rk, request_id,
    trim(regexp_replace(regexp_replace(lower(replace(coalesce(title, '') || ' ' || coalesce(review_text, ''), 'İ', 'i' || chr(775))),
      '<[^>]+>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS doc
  FROM review_requests
), w AS (
  SELECT rk, unnest(string_split(doc, ' ')) AS word FROM r WHERE doc <> ''
), k AS (
  SELECT rk, count(*) AS n_words, count(*) FILTER (WHERE v.term IS NULL OR length(w.word) < 2) AS n_unknown
  FROM w LEFT JOIN vocab v ON v.term = w.word GROUP BY rk
)
SELECT r.request_id, CAST(coalesce(k.n_words, 0) AS BIGINT) AS n_words,
  CASE WHEN coalesce(k.n_words, 0) > 0 THEN k.n_unknown / k.n_words ELSE 0.0 END AS oov_rate
FROM r LEFT JOIN k ON k.rk = r.rk
