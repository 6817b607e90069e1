-- Positive-class probability of each request under the production model:
-- sigmoid(intercept + sum(weight * tfidf)), tfidf = (1 + ln tf) * idf, L2-normalised over known terms.
WITH prod AS (SELECT * FROM deployed_models WHERE stage = 'production'),
vocab AS (
  SELECT term, first(idf) AS idf, first(weight) AS weight FROM model_terms
  WHERE model_version = (SELECT model_version FROM prod) GROUP BY term
), r AS (
  SELECT row_number() OVER () AS rk, request_id,
    trim(regexp_replace(regexp_replace(lower(replace(coalesce(title, '') || ' ' || coalesce(review_text, ''), 'İ', 'i' || chr(775))),
      '<[^>]+>', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS doc
  FROM review_requests
), t AS (
  SELECT rk, list_filter(string_split(doc, ' '), lambda x: length(x) >= 2) AS toks FROM r
), u AS (
  SELECT rk, unnest(toks) AS term FROM t
  UNION ALL
  SELECT rk, toks[i] || ' ' || toks[i + 1] AS term
  FROM (SELECT rk, toks, unnest(range(1, len(toks))) AS i FROM t)
  WHERE (SELECT ngram_max FROM prod) >= 2
), tf AS (
  SELECT rk, term, count(*) AS tf FROM u GROUP BY rk, term
), s AS (
  SELECT rk, sum((1 + ln(tf)) * idf * weight) AS dot, sum(((1 + ln(tf)) * idf) * ((1 + ln(tf)) * idf)) AS sq
  FROM tf JOIN vocab USING (term) GROUP BY rk
)
SELECT r.request_id,
  1 / (1 + exp(-((SELECT intercept FROM prod) + coalesce(s.dot / sqrt(s.sq), 0)))) AS positive_probability
FROM r LEFT JOIN s USING (rk)
