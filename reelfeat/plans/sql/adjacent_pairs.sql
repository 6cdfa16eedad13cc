-- with: _valid _liked
SELECT user_id, pos, src, dst FROM pairs
