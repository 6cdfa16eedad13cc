-- with: _valid _stats
SELECT movie_id, avg_rating,
  CASE WHEN max(avg_rating) OVER () = min(avg_rating) OVER () THEN 0.5
       ELSE (avg_rating - min(avg_rating) OVER ()) / (max(avg_rating) OVER () - min(avg_rating) OVER ())
  END AS scaled
FROM stats
