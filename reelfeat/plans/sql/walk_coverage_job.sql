-- with: _valid _liked
WITH RECURSIVE moves AS (
  SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS p FROM edges
),
step AS (
  SELECT 1 AS k, src AS node, sum(weight) / (SELECT sum(weight) FROM edges) AS chance
  FROM edges GROUP BY src
  UNION ALL
  SELECT k, node, sum(chance) FROM (
    SELECT k + 1 AS k, dst AS node, chance * p AS chance FROM step JOIN moves ON src = node WHERE k < 10)
  GROUP BY k, node
)
SELECT CAST(node AS BIGINT) AS movie_id, 20000 * sum(chance) AS expected,
  20000 * sum(chance) >= 5 AS covered
FROM step GROUP BY node
