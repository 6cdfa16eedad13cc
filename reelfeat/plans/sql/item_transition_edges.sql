-- with: _valid _liked
SELECT src, dst, weight, sum(weight) OVER (PARTITION BY src) AS out_weight,
  weight / sum(weight) OVER (PARTITION BY src) AS probability
FROM edges
