-- with: _movies
WITH clean_tags AS (SELECT movie_id, unnest(genres) AS tag FROM clean_genres),
clean_vocab AS (
  SELECT tag, CAST(row_number() OVER (ORDER BY count(*) DESC, tag) - 1 AS INTEGER) AS index
  FROM clean_tags GROUP BY tag
)
SELECT g.movie_id,
  coalesce((SELECT list_sort(list(v.index)) FROM clean_tags t JOIN clean_vocab v ON t.tag = v.tag
            WHERE t.movie_id = g.movie_id), []) AS indexes,
  CAST((SELECT count(*) FROM clean_vocab) AS INTEGER) AS size
FROM clean_genres g
