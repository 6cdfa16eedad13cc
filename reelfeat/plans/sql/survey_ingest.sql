-- with: _survey
SELECT * FROM survey_clean
