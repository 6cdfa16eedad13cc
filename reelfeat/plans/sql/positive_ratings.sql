-- with: _valid
SELECT user_id, movie_id, value AS rating, ts, ingested_at FROM valid WHERE value >= 3.5
