-- with: _survey
WITH scores AS (
  SELECT f.feature, f.score, label FROM survey_clean,
  LATERAL (VALUES ('age', age), ('yearsmarried', yearsmarried), ('religiousness', religiousness),
                  ('education', education), ('occupation', occupation), ('rating', rating)) f(feature, score)
),
ranked AS (
  SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY score)
         + (count(*) OVER (PARTITION BY feature, score) - 1) / 2.0 AS r
  FROM scores
)
SELECT feature, CAST(sum(label) AS BIGINT) AS positives, CAST(sum(1 - label) AS BIGINT) AS negatives,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(CASE WHEN label = 1 THEN r ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
    / (sum(label) * sum(1 - label)) END AS auc
FROM ranked GROUP BY feature
