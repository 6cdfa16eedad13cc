-- with: _valid _liked
SELECT user_id, array_to_string(list(CAST(movie_id AS VARCHAR) ORDER BY ts, movie_id), ' ') AS sentence,
  list(CAST(movie_id AS VARCHAR) ORDER BY ts, movie_id) AS tokens
FROM liked GROUP BY user_id
