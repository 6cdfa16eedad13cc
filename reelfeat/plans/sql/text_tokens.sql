-- with: _words
SELECT source, line_no, pos, word FROM tokens
