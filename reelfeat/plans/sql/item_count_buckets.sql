-- with: _valid _stats _cuts
SELECT s.movie_id, s.rating_count,
  CAST((SELECT count(*) FROM cuts WHERE cut <= s.rating_count) AS INTEGER) AS bucket,
  CAST((SELECT count(*) FROM cuts) + 1 AS INTEGER) AS n_buckets
FROM stats s
