-- with: _valid _liked
WITH last_step AS (SELECT * FROM pairs QUALIFY pos = max(pos) OVER (PARTITION BY user_id)),
earlier AS (
  SELECT src, dst, count(*) AS weight FROM (
    SELECT * FROM pairs QUALIFY pos < max(pos) OVER (PARTITION BY user_id)) GROUP BY src, dst
),
ranked AS (
  SELECT src, dst, CAST(row_number() OVER (
    PARTITION BY src ORDER BY weight DESC, CAST(dst AS BIGINT)) AS INTEGER) AS target_rank
  FROM earlier
)
SELECT user_id, CAST(src AS BIGINT) AS previous, CAST(dst AS BIGINT) AS target, target_rank,
  avg(CASE WHEN target_rank <= 10 THEN 1.0 ELSE 0.0 END) OVER () AS hit_rate
FROM last_step LEFT JOIN ranked USING (src, dst)
