SELECT DISTINCT movie_id, CAST(movie_id AS INTEGER) AS index,
  CAST((SELECT max(movie_id) FROM movies) + 1 AS INTEGER) AS size
FROM movies
