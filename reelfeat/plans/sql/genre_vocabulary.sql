-- with: _movies
SELECT tag, occurrences, index, CAST(count(*) OVER () AS INTEGER) AS vocab_size FROM raw_vocab
