counts_sorted AS (
  SELECT rating_count, row_number() OVER (ORDER BY rating_count) AS rnk,
         count(*) OVER () AS n
  FROM stats
),
cuts AS (
  SELECT DISTINCT c.rating_count AS cut
  FROM counts_sorted c, range(1, 100) r(i)
  WHERE c.rnk = CAST(ceil(CAST(r.i AS DOUBLE) * c.n / 100.0) AS BIGINT)
)
