-- with: _words
SELECT word, count FROM word_counts
