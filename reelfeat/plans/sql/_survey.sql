survey_distinct AS (SELECT DISTINCT * FROM survey_responses),
survey_checked AS (
  SELECT *,
    CASE
      WHEN affairs IS NULL THEN 'no_label'
      WHEN affairs NOT IN (0, 1, 2, 3, 7, 12) THEN 'bad_label'
      WHEN gender IS NULL OR children IS NULL OR age IS NULL OR yearsmarried IS NULL
        OR religiousness IS NULL OR education IS NULL OR occupation IS NULL OR rating IS NULL
        THEN 'missing'
      WHEN lower(trim(gender, ' ')) NOT IN ('female', 'male')
        OR lower(trim(children, ' ')) NOT IN ('yes', 'no') THEN 'bad_category'
      WHEN age < 16 OR age > 100 THEN 'bad_age'
    END AS reason
  FROM survey_distinct
),
survey_clean AS (
  SELECT response_id, affairs, lower(trim(gender, ' ')) AS gender,
         lower(trim(children, ' ')) AS children, age, yearsmarried, religiousness,
         education, occupation, rating, CAST(affairs > 0 AS DOUBLE) AS label
  FROM survey_checked WHERE reason IS NULL
)
