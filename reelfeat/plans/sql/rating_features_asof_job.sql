-- with: _valid
SELECT user_id, movie_id, ts, value AS rating, CAST(value >= 3.5 AS DOUBLE) AS label,
  count(*) OVER u AS user_count, avg(value) OVER u AS user_avg,
  count(*) OVER m AS movie_count, avg(value) OVER m AS movie_avg
FROM valid
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
