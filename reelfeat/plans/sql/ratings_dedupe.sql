SELECT user_id, movie_id, rating, ts, ingested_at, count(*) AS copies
FROM ratings GROUP BY ALL
