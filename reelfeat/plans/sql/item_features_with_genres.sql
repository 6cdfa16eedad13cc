-- with: _valid _stats _cuts _movies
SELECT s.movie_id, g.title, g.genres, s.rating_count, s.avg_rating, s.var_rating,
  CAST((SELECT count(*) FROM cuts WHERE cut <= s.rating_count) AS INTEGER) AS count_bucket,
  CASE WHEN max(s.avg_rating) OVER () = min(s.avg_rating) OVER () THEN 0.5
       ELSE (s.avg_rating - min(s.avg_rating) OVER ())
            / (max(s.avg_rating) OVER () - min(s.avg_rating) OVER ()) END AS scaled_avg
FROM stats s LEFT JOIN clean_genres g ON s.movie_id = g.movie_id
