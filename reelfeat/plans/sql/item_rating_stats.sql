-- with: _valid _stats
SELECT movie_id, rating_count, avg_rating, var_rating FROM stats
