-- with: _movies
SELECT t.movie_id, list_sort(list_distinct(list(v.index))) AS indexes,
  CAST((SELECT count(*) FROM raw_vocab) AS INTEGER) AS size
FROM raw_tags t JOIN raw_vocab v ON t.tag = v.tag
GROUP BY t.movie_id
