-- with: _valid
WITH fit_stats AS (
  SELECT movie_id, count(*) AS rating_count, avg(value) AS avg_rating
  FROM valid WHERE ts < 1704067200 GROUP BY movie_id
),
fit_sorted AS (
  SELECT rating_count, row_number() OVER (ORDER BY rating_count) AS rnk, count(*) OVER () AS n
  FROM fit_stats
),
fit_cuts AS (
  SELECT DISTINCT f.rating_count AS cut FROM fit_sorted f, range(1, 100) r(i)
  WHERE f.rnk = CAST(ceil(CAST(r.i AS DOUBLE) * f.n / 100.0) AS BIGINT)
),
bounds AS (SELECT min(avg_rating) AS lo, max(avg_rating) AS hi FROM fit_stats),
all_stats AS (
  SELECT movie_id, count(*) AS rating_count, avg(value) AS avg_rating FROM valid GROUP BY movie_id
)
SELECT a.movie_id, a.rating_count, a.avg_rating,
  CAST((SELECT count(*) FROM fit_cuts WHERE cut <= a.rating_count) AS INTEGER) AS bucket,
  CASE WHEN b.hi = b.lo THEN 0.5 ELSE (a.avg_rating - b.lo) / (b.hi - b.lo) END AS scaled
FROM all_stats a, bounds b
