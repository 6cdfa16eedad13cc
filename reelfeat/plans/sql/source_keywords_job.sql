-- with: _words
WITH counts AS (SELECT source, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY ALL),
spread AS (SELECT word, count(*) AS sources FROM counts GROUP BY word),
scored AS (
  SELECT source, word, count, sources,
         round(count * ln(((SELECT count(DISTINCT source) FROM text_lines) + 1) / (sources + 1)), 6) AS score
  FROM counts JOIN spread USING (word)
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank,
       word, count, sources, score
FROM scored
QUALIFY rank <= 10
