-- One row per token.
WITH split AS (
  SELECT row_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens FROM reviews
)
SELECT row_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM split
