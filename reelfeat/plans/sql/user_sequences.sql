-- with: _valid _liked
SELECT user_id, list(CAST(movie_id AS VARCHAR) ORDER BY ts, movie_id) AS sequence,
  CAST(count(*) AS INTEGER) AS length
FROM liked GROUP BY user_id
