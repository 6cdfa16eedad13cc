stats AS (
  SELECT movie_id, count(*) AS rating_count, avg(value) AS avg_rating,
         var_samp(value) AS var_rating
  FROM valid GROUP BY movie_id
)
