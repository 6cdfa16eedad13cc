-- with: _valid _liked
SELECT dst AS node, sum(weight) AS in_weight FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
