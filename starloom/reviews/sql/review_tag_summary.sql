-- Current reviews by tidied tag, channel and stars.
WITH latest AS (
  SELECT * FROM reviews
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), tagged AS (
  SELECT DISTINCT id, trim(lower(unnest(tags)), ' ') AS tag FROM latest
)
SELECT tag, meta.source AS source, count(*) AS review_count,
  count(*) FILTER (rating = 1) AS stars_1,
  count(*) FILTER (rating = 2) AS stars_2,
  count(*) FILTER (rating = 3) AS stars_3,
  count(*) FILTER (rating = 4) AS stars_4,
  count(*) FILTER (rating = 5) AS stars_5,
  count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS unrated
FROM latest LEFT JOIN tagged ON tagged.id = latest.id AND tag <> ''
GROUP BY 1, 2
