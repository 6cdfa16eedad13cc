-- with: _valid
SELECT * FROM (
  SELECT user_id, movie_id, rating, ts, ingested_at,
    CASE
      WHEN movie_id IS NULL THEN 'no_movie'
      WHEN ts IS NULL THEN 'no_time'
      WHEN rating IS NULL THEN 'no_rating'
      WHEN NOT regexp_full_match(trim(rating, ' '), '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
      WHEN NOT (TRY_CAST(trim(rating, ' ') AS DOUBLE) BETWEEN 0.5 AND 5.0
                AND TRY_CAST(trim(rating, ' ') AS DOUBLE) * 2
                    = floor(TRY_CAST(trim(rating, ' ') AS DOUBLE) * 2)) THEN 'out_of_range'
    END AS reason
  FROM feed_distinct
) WHERE reason IS NOT NULL
