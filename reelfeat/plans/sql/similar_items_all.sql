WITH usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
    AND list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0
),
scored AS (
  SELECT a.vec_id AS query_id, b.vec_id AS neighbour_id,
    list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS similarity
  FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND len(a.v) = len(b.v)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank
  FROM scored
)
SELECT query_id, rank, neighbour_id, similarity FROM ranked WHERE rank <= 10
