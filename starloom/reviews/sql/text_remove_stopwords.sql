-- Each text without the stop words of its language.
WITH split AS (
  SELECT row_id, lower(meta.lang) AS lang,
    regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens,
    ['the', 'is', 'a', 'and', 'it', 'was', 'of', 'to', 'this', 'in'] AS english,
    ['yang', 'dan', 'di', 'ini', 'dari', 'untuk', 'juga', 'ke'] AS indonesian,
    CASE lang WHEN 'en' THEN english WHEN 'id' THEN indonesian ELSE english || indonesian END
      AS stop_words
  FROM reviews
), filtered AS (
  SELECT *, list_filter(tokens, lambda t: NOT list_contains(stop_words, t)) AS kept FROM split
)
SELECT row_id, lang, array_to_string(kept, ' ') AS kept_words, len(kept)::INT AS kept_count,
  (len(tokens) - len(kept))::INT AS dropped_count
FROM filtered
