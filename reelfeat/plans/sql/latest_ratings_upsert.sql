-- with: _valid
SELECT user_id, movie_id,
  arg_max(value, (ts, ingested_at, value)) AS rating,
  max(ts) AS rated_at,
  min(ts) AS first_ts,
  count(DISTINCT (ts, value)) AS n_ratings
FROM valid GROUP BY user_id, movie_id
