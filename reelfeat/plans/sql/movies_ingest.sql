-- with: _movies
SELECT g.movie_id, g.title, g.genres, CAST(len(g.genres) AS INTEGER) AS n_genres,
  CAST(nullif(regexp_extract(trim(g.title, ' '), '\((\d{4})\)$', 1), '') AS INTEGER) AS year
FROM clean_genres g
