-- The vocabulary per language.
WITH latest AS (
  SELECT * FROM reviews
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), terms AS (
  SELECT id, lower(meta.lang) AS lang, rating,
    unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
  FROM latest
), per_review AS (
  SELECT *, count(*) AS n FROM terms
  WHERE term NOT IN ('the', 'is', 'a', 'and', 'it', 'was', 'yang', 'dan')
  GROUP BY ALL
)
SELECT lang, term, sum(n)::BIGINT AS occurrences, count(*) AS review_count,
  avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM per_review
GROUP BY 1, 2
