-- with: _valid _movies
WITH tag_likes AS (
  SELECT user_id, tag, count(*) AS n
  FROM valid JOIN (SELECT movie_id, unnest(genres) AS tag FROM clean_genres) USING (movie_id)
  WHERE value >= 3.5 GROUP BY user_id, tag
),
favourite AS (
  SELECT user_id, list(tag ORDER BY n DESC, tag)[1:5] AS top_genres FROM tag_likes GROUP BY user_id
)
SELECT user_id, count(*) AS rating_count, avg(value) AS avg_rating, var_samp(value) AS var_rating,
  count(*) FILTER (value >= 3.5) AS liked_count, min(ts) AS first_ts, max(ts) AS last_ts,
  coalesce(any_value(top_genres), []) AS top_genres
FROM valid LEFT JOIN favourite USING (user_id) GROUP BY user_id
