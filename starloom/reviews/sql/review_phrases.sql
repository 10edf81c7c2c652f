-- Pairs of neighbouring tokens and their lift.
WITH latest AS (
  SELECT * FROM reviews
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), tokens AS (
  SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word
  FROM (SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM latest)
), kept AS (
  SELECT * FROM tokens WHERE word NOT IN ('the', 'is', 'a', 'and', 'it', 'was', 'yang', 'dan')
), counts AS (
  SELECT a.word AS first_word, b.word AS second_word, count(DISTINCT a.id) AS review_count,
    count(*) AS occurrences
  FROM kept a JOIN kept b ON b.id = a.id AND b.place = a.place + 1
  GROUP BY 1, 2
)
SELECT *,
  occurrences * sum(occurrences) OVER ()
    / sum(occurrences) OVER (PARTITION BY first_word)
    / sum(occurrences) OVER (PARTITION BY second_word) AS lift
FROM counts
QUALIFY review_count >= 3
