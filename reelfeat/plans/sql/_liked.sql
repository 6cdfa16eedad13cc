liked AS (SELECT user_id, ts, movie_id FROM valid WHERE value >= 3.5),
pairs AS (
  SELECT * FROM (
    SELECT user_id,
           CAST(row_number() OVER w AS INTEGER) AS pos,
           CAST(movie_id AS VARCHAR) AS src,
           CAST(lead(movie_id) OVER w AS VARCHAR) AS dst
    FROM liked
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id)
  ) WHERE dst IS NOT NULL
),
edges AS (SELECT src, dst, count(*) AS weight FROM pairs GROUP BY src, dst)
