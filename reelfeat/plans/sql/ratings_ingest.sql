-- with: _valid
SELECT DISTINCT user_id, movie_id, value AS rating, ts, ingested_at FROM valid
