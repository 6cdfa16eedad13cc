WITH usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
    AND list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0
),
q AS (SELECT vec_id, v FROM usable ORDER BY vec_id LIMIT 1),
scored AS (
  SELECT u.vec_id, list_dot_product(u.v, q.v) / (sqrt(list_dot_product(u.v, u.v)) * sqrt(list_dot_product(q.v, q.v))) AS similarity
  FROM usable u, q WHERE u.vec_id <> q.vec_id AND len(u.v) = len(q.v)
)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, vec_id) AS INTEGER) AS rank, vec_id, similarity
FROM scored ORDER BY similarity DESC, vec_id LIMIT 20
