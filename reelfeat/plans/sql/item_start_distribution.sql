-- with: _valid _liked
SELECT src AS node, sum(weight) AS out_weight,
  sum(weight) / (SELECT sum(weight) FROM edges) AS probability
FROM edges GROUP BY src
