-- with: _valid _stats
SELECT movie_id, [avg_rating] AS vector FROM stats
