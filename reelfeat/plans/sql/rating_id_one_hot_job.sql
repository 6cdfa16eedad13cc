-- with: _valid
SELECT user_id, movie_id, ts,
  CAST(user_id AS INTEGER) AS user_index, CAST(max(user_id) OVER () + 1 AS INTEGER) AS user_size,
  CAST(movie_id AS INTEGER) AS movie_index, CAST(max(movie_id) OVER () + 1 AS INTEGER) AS movie_size
FROM valid
