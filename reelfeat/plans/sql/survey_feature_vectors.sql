-- with: _survey
WITH g0 AS (SELECT gender FROM survey_clean GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
c0 AS (SELECT children FROM survey_clean GROUP BY children ORDER BY count(*) DESC, children LIMIT 1)
SELECT response_id,
  [CAST(gender = (SELECT gender FROM g0) AS DOUBLE), CAST(children = (SELECT children FROM c0) AS DOUBLE),
   age, yearsmarried, religiousness, education, occupation, rating] AS features,
  label
FROM survey_clean
