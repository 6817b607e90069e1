-- Surplus sentences repeating an earlier (review, label) pair.
SELECT CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c) - count(*) AS BIGINT) AS n_duplicates,
       coalesce(100.0 * (sum(c) - count(*)) / sum(c), 0.0) AS pct_duplicates
FROM (SELECT review, label, count(*) AS c FROM labelled_sentences GROUP BY review, label)
