movies_distinct AS (SELECT DISTINCT movie_id, title, genres FROM movies),
raw_tags AS (
  SELECT movie_id, title, unnest(string_split(genres, '|')) AS tag,
         CAST(generate_subscripts(string_split(genres, '|'), 1) - 1 AS INTEGER) AS pos
  FROM movies_distinct WHERE genres IS NOT NULL
),
raw_vocab AS (
  SELECT tag, count(*) AS occurrences,
         CAST(row_number() OVER (ORDER BY count(*) DESC, tag) - 1 AS INTEGER) AS index
  FROM raw_tags GROUP BY tag
),
clean_genres AS (
  SELECT movie_id, title,
    coalesce(list_sort(list_distinct(list_filter(
      list_transform(string_split(genres, '|'), lambda t: lower(trim(t, ' '))),
      lambda t: t <> '' AND t <> '(none)'))), []) AS genres
  FROM movies_distinct
)
