-- with: _words
SELECT source, word, count(*) AS count FROM tokens GROUP BY source, word
