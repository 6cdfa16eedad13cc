SELECT user_id, movie_id, rating, ts, ingested_at,
  CASE WHEN user_id BETWEEN -2147483648 AND 2147483647 THEN CAST(user_id AS INTEGER) END AS user_int,
  CASE WHEN movie_id BETWEEN -2147483648 AND 2147483647 THEN CAST(movie_id AS INTEGER) END AS movie_int,
  CASE WHEN trim(rating, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE)
       WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS rating_value,
  CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating_int
FROM ratings
