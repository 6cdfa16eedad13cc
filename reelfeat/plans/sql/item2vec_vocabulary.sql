-- with: _valid _liked
SELECT CAST(movie_id AS VARCHAR) AS movie_id, count(*) AS occurrences FROM liked
GROUP BY movie_id HAVING count(*) >= 5
