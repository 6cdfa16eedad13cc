feed_distinct AS (
  SELECT DISTINCT user_id, movie_id, rating, ts, ingested_at FROM ratings
),
valid AS (
  SELECT *, TRY_CAST(trim(rating, ' ') AS DOUBLE) AS value
  FROM feed_distinct
  WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND rating IS NOT NULL
    AND regexp_full_match(trim(rating, ' '), '[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(trim(rating, ' ') AS DOUBLE) BETWEEN 0.5 AND 5.0
    AND TRY_CAST(trim(rating, ' ') AS DOUBLE) * 2 = floor(TRY_CAST(trim(rating, ' ') AS DOUBLE) * 2)
)
