-- Each text reduced to its words.
SELECT row_id, array_to_string(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), ' ') AS clean_text
FROM reviews
