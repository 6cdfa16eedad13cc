-- with: _movies
SELECT movie_id, title, tag, pos FROM raw_tags
