-- with: _valid _liked
SELECT src, dst, weight FROM edges
