-- with: _survey
SELECT response_id, affairs, gender, children, age, yearsmarried, religiousness, education,
  occupation, rating, reason
FROM survey_checked WHERE reason IS NOT NULL
