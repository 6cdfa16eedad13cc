"""Exact top-k search by inner product, with MaxScore pruning inside shards.

A term is a vector component; a shard keeps the values of each term together.
For a block of queries, a term's bound in a piece of a shard is its largest
possible contribution there.  Terms split into essential ones and the rest,
which cannot lift a vector over a query's k-th best score without them.
Essential terms are scored for every vector of the piece, the others only for
vectors that their bounds still leave competitive.  Shards merge at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfeat.llm.tables import read_table, settled

TOP = 20
SCALE = 64
EVERY = 20
SHARD_ROWS, QUERY_ROWS, PIECE_ROWS = 16_384, 4_096, 2_048


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  scale: float = SCALE) -> DataFrame:
    """(id, terms): components as whole numbers, floor(scale * x).

    Vectors that are null or hold a null, NaN or infinity are left out, as are
    null ids.  Of rows that share an id the smallest vector counts.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(
                x.cast("double") * scale).cast("long")).alias("terms"))
            .groupBy("id").agg(F.min("terms").alias("terms")))


def blocked(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Vectors in blocks of about ``rows``: (block, ids, terms, width), sorted by id; their number."""
    parts = -(-vectors.count() // rows)

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        lists = table["terms"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        width = int(sizes.max())
        matrix = np.zeros((len(sizes), width), dtype="<i8")
        matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        return pa.table({"block": [key[0].as_py()], "width": [width],
                         "ids": [table["id"].to_numpy().astype("<i8").tobytes()],
                         "terms": [matrix.tobytes()]})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, parts))))
            .groupBy("block").applyInArrow(join, "block long, width long, ids binary, terms binary")), parts


def _merged(k: int, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """The k best of (query, score, id) triples of each query, ties to the smaller id."""
    query, score, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], score[keep], ids[keep]


def shard_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, terms: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a shard for each query: (query number, score, id).

    ``ids`` ascend, so a later vector must score higher than the k-th best to enter.
    """
    width = max(queries.shape[1], terms.shape[1])
    queries, terms = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, terms))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(terms).max(initial=0)) * width
    if largest < 2 ** 53:  # floating point is exact, and much faster
        queries, terms = queries.astype(float), terms.astype(float)
    n = len(queries)
    best = (np.zeros(0, np.int64), np.zeros(0, queries.dtype), np.zeros(0, np.int64))
    lowest = np.full(n, -np.inf)
    for start in range(0, len(ids), PIECE_ROWS):
        piece, own = terms[start:start + PIECE_ROWS], ids[start:start + PIECE_ROWS]
        at = np.minimum(np.searchsorted(own, query_ids), len(own) - 1)
        itself = np.flatnonzero(own[at] == query_ids)
        high = np.maximum(queries * piece.max(axis=0), queries * piece.min(axis=0))
        low = np.minimum(queries * piece.max(axis=0), queries * piece.min(axis=0))
        order = np.argsort(-(high - low).sum(axis=0))
        # Bound of a vector that gains nothing from the first terms and all from the others.
        without = (np.cumsum(low[:, order], axis=1) - low[:, order]
                   + np.cumsum(high[:, order][:, ::-1], axis=1)[:, ::-1])
        essential = int(np.median((without > lowest[:, None]).sum(axis=1)))
        first, rest = order[:essential], order[essential:]
        score = queries[:, first] @ piece[:, first].T
        bound = np.minimum(high[:, rest].sum(axis=1)[:, None], np.outer(
            np.linalg.norm(queries[:, rest], axis=1), np.linalg.norm(piece[:, rest], axis=1)) + 1)
        open_ = score + bound > lowest[:, None]
        open_[itself, at[itself]] = False
        if open_.mean() > 0.02:
            score = score + queries[:, rest] @ piece[:, rest].T
            filled = np.where(open_, score, -np.inf)
            if len(own) > k:  # at least the k-th best of this piece itself
                at_least = -np.partition(-filled, k - 1, axis=1)[:, k - 1]
                open_ &= filled >= at_least[:, None]
            row, column = np.nonzero(open_ & (filled > lowest[:, None]))
            found = score[row, column]
        else:
            row, column = np.nonzero(open_)
            found = score[row, column] + np.einsum(
                "ij,ij->i", queries[row][:, rest], piece[column][:, rest])
            better = found > lowest[row]
            row, column, found = row[better], column[better], found[better]
        if len(row):
            best = _merged(k, best, (row, found, own[column]))
            counts = np.bincount(best[0], minlength=n)
            full = np.flatnonzero(counts == k)
            lowest[full] = best[1][np.cumsum(counts)[full] - 1]
    return best


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The k vectors with the highest inner product for each query, other than itself.

    Both tables hold (id, terms) with distinct ids.  Returns (query_id, rank,
    vec_id, score), ties to the smaller id; queries with fewer than k other
    vectors get all of them.  Missing trailing terms count as 0.  Scores must
    fit a long.  Empty tables give no rows.
    """
    asked, asked_blocks = blocked(queries, QUERY_ROWS)
    shards, _ = blocked(vectors, SHARD_ROWS)
    every = F.explode(F.expr(f"sequence(0L, {max(1, asked_blocks) - 1}L)"))
    shards = settled(shards, "top-k").withColumnsRenamed(
        {"block": "shard", "ids": "vector_ids", "terms": "vectors", "width": "columns"})
    pairs = (shards.select("shard", every.alias("block"))
             .repartition("shard", "block")
             .join(settled(asked, "top-k"), "block").join(shards, "shard")
             .select("ids", "terms", "width", "vector_ids", "vectors", "columns"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = [batch.column(c)[i].as_py() for c in range(6)]
                one, two = (np.frombuffer(row[c], "<i8") for c in (0, 3))
                q, x = (np.frombuffer(row[c + 1], "<i8").reshape(len(ids), row[c + 2])
                        for c, ids in ((0, one), (3, two)))
                query, score, found = shard_best(one, q, two, x, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[query]), pa.array(found), pa.array(score.astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    vectors = settled(whole_vectors(read_table(spark, folder, "embeddings")), "top-k")
    return top_matches(vectors.where(F.col("id") % EVERY == 0), vectors)
