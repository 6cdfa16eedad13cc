line_words AS (
  SELECT source, line_no,
    CASE WHEN line <> '' AND regexp_replace(line, '[,| ]+$', '') = '' THEN []
         ELSE string_split_regex(regexp_replace(line, '[,| ]+$', ''), '[,| ]') END AS words
  FROM text_lines
),
tokens AS (
  SELECT source, line_no, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
         unnest(words) AS word
  FROM line_words
),
word_counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
