-- with: _valid _movies
WITH tags AS (SELECT movie_id, unnest(genres) AS tag FROM clean_genres),
named AS (
  SELECT 0 AS kind, user_id AS id, NULL AS tag, count(*) AS n FROM valid GROUP BY user_id
  UNION ALL SELECT 1, movie_id, NULL, count(*) FROM valid GROUP BY movie_id
  UNION ALL SELECT 2, NULL, tag, count(*) FROM valid JOIN tags USING (movie_id) GROUP BY tag
),
placed AS (
  SELECT *, CAST(row_number() OVER (ORDER BY kind, n DESC, id, tag) - 1 AS INTEGER) AS position
  FROM named
),
movie_places AS (
  SELECT movie_id, list(position) AS places FROM tags JOIN placed ON kind = 2 AND placed.tag = tags.tag
  GROUP BY movie_id
)
SELECT v.user_id, v.movie_id, v.ts,
  list_sort(list_concat([u.position, m.position], coalesce(places, []))) AS positions,
  CAST((SELECT count(*) FROM placed) AS INTEGER) AS size
FROM valid v JOIN placed u ON u.kind = 0 AND u.id = v.user_id
JOIN placed m ON m.kind = 1 AND m.id = v.movie_id LEFT JOIN movie_places p ON p.movie_id = v.movie_id
