-- with: _valid _movies
WITH counts AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
         movie_id, count(*) AS rating_count
  FROM valid GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rating_count DESC, movie_id) AS rank
  FROM counts
)
SELECT p.month, p.rank, p.movie_id, m.title, p.rating_count, b.rank AS previous_rank
FROM placed p
LEFT JOIN placed b ON b.movie_id = p.movie_id AND b.month = p.month - INTERVAL 1 MONTH
LEFT JOIN (SELECT DISTINCT movie_id, title FROM movies_distinct) m ON m.movie_id = p.movie_id
WHERE p.rank <= 10
