-- with: _survey
WITH vals AS (
  SELECT 'gender' AS "column", gender AS value FROM survey_distinct WHERE gender IS NOT NULL
  UNION ALL
  SELECT 'children', children FROM survey_distinct WHERE children IS NOT NULL
)
SELECT "column", value, count(*) AS occurrences,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS index
FROM vals GROUP BY "column", value
