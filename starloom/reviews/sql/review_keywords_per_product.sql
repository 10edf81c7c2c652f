-- Each product's first five terms by TF-IDF.
WITH latest AS (
  SELECT * FROM reviews
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), terms AS (
  SELECT product_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
  FROM latest
  WHERE product_id IS NOT NULL
), counts AS (
  SELECT *, count(*) AS occurrences FROM terms
  WHERE term NOT IN ('the', 'is', 'a', 'and', 'it', 'was', 'yang', 'dan')
  GROUP BY ALL
), scored AS (
  SELECT *,
    occurrences * ln(
      (SELECT count(DISTINCT product_id) FROM counts) / count(*) OVER (PARTITION BY term)
    ) AS score
  FROM counts
)
SELECT product_id,
  (row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, term))::INT
    AS term_rank,
  term, occurrences, score
FROM scored
QUALIFY term_rank <= 5
