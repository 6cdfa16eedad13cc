"""Best-fit packing of documents into token sequences of a fixed capacity.

Documents become token pieces on the executors.  Only the number of pieces of
each length (at most ``capacity`` rows, whatever the corpus) goes to the
driver, where bin completion plans the sequences: around the largest piece left
it enumerates the undominated fillings, prunes by waste bounds and keeps the
best complete plan so far, starting from best fit, as the incumbent.  A filling
is used as often as the counts allow, so the plan stays small too.  The
executors then number the pieces of each length and look up their places.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelfeat.llm import byte_bpe
from reelfeat.llm.tables import read_table, settled

CAPACITY = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Fillings tried after the first complete plan before the search keeps its incumbent.
SEARCH_STEPS = 4_000
#: Deepest levels of the search that keep their list of fillings; it grows with the number of lengths.
OPEN_LEVELS = 32

Filling = tuple[int, ...]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Token pieces of every document: (doc_id, piece, start, length, ids).

    A document is its text's ids and ``end_id``; ids are little-endian unsigned
    32-bit numbers in a binary column.  Only documents over ``capacity`` are
    cut, so that all pieces but the first are full.  Null texts count as empty,
    repeated rows each yield their own pieces, other columns are not kept.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.encoder(definition.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                rows, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1).fill_null("").to_pylist()):
                    raw = np.array(bpe.encode(text), dtype="<u4").tobytes() + end
                    total = len(raw) // 4
                    at, to = 0, total % capacity or capacity if total > capacity else total
                    for k in range(-(-total // capacity)):
                        rows.append(i)
                        piece.append(k)
                        start.append(at)
                        length.append(to - at)
                        ids.append(raw[4 * at:4 * to])
                        at, to = to, to + capacity
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=schema.fieldNames())

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _up_to(bits: int, most: int) -> int:
    """``bits`` shifted up by every number from 0 to ``most``."""
    done = 0
    while done < most:
        step = min(done + 1, most - done)
        bits |= bits << step
        done += step
    return bits


def fillings(counts: np.ndarray, largest: int, capacity: int) -> Iterator[Filling | None]:
    """Undominated fillings around one piece of length ``largest``, least waste first.

    A filling is dominated when one piece left over could take the place of some
    of its pieces without being smaller.  Fillings have any number of pieces; with
    equal waste, those with the largest pieces come first.  ``None`` stands for a
    dominated branch, so that the caller can stop; it never comes first.
    """
    left = counts.copy()
    left[largest] -= 1
    room = capacity - largest
    sizes = np.flatnonzero(left[:room + 1]).tolist()
    have = left[sizes].tolist()
    # Bit s of sums[i] is set if pieces of the i smallest lengths can add up to s.
    sums = [1]
    for size, n in zip(sizes, have, strict=True):
        bits, n, some = sums[-1], min(n, room // size), 1
        while n:
            bits |= bits << min(some, n) * size
            n, some = n - min(some, n), 2 * some
        sums.append(bits & ((1 << room + 1) - 1))
    there = sum(1 << size for size in sizes)

    def ways(total: int, lengths: int, waste: int, free: int, one: int,
             more: int) -> Iterator[Filling | None]:
        """Pieces of the smallest ``lengths`` lengths that add up to ``total``.

        ``free`` has the lengths left over, ``one`` those taken, ``more`` the sums of two or more.
        """
        if not total:
            yield None if free & (_up_to(1, waste) - 1) else ()
            return
        for i in range(min(lengths, bisect_right(sizes, total)), 0, -1):
            if not sums[i] >> total & 1:
                return
            size = sizes[i - 1]
            for n in range(min(have[i - 1], total // size), 0, -1):
                if not sums[i - 1] >> total - n * size & 1:
                    continue
                now, single, several = free & ~(1 << size) if n == have[i - 1] else free, one, more
                for _ in range(n):
                    several |= (single | several) << size
                    single |= 1 << size
                if now & (_up_to(several, waste) | (_up_to(single << 1, waste - 1) if waste else 0)):
                    yield None
                    continue
                for rest in ways(total - n * size, i - 1, waste, now, single, several):
                    yield None if rest is None else (size,) * n + rest

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for rest in ways(total, len(sizes), room - total, there, 0, 0):
                yield None if rest is None else (largest, *rest)


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: total size, and pieces too large to share a sequence."""
    lengths = np.arange(capacity + 1)
    bound = -(-int(counts @ lengths) // capacity)
    above = np.concatenate([np.cumsum(counts[::-1])[::-1], [0]])
    weight = np.concatenate([[0], np.cumsum(counts * lengths)])
    for small in range(capacity // 2 + 1):
        big, half = capacity - small + 1, capacity // 2 + 1
        alone = int(above[min(big, capacity + 1)])
        middle = int(above[half] - above[max(big, half)])
        free = middle * capacity - int(weight[max(big, half)] - weight[half])
        rest = int(weight[half] - weight[small])
        bound = max(bound, alone + middle + max(0, -(-(rest - free) // capacity)))
    return bound


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """Largest piece first, then always the largest that still fits."""
    left, plan = counts.copy(), []
    while len(there := np.flatnonzero(left)):
        filling, room = [], capacity
        while len(there := there[there <= room]):
            filling.append(int(there[-1]))
            room -= filling[-1]
            left[filling[-1]] -= 1
            there = there[left[there] > 0]
        times = 1 + min(int(left[x]) // filling.count(x) for x in set(filling))
        for x in set(filling):
            left[x] -= (times - 1) * filling.count(x)
        plan.append((tuple(filling), times))
    return plan


def plan_sequences(counts: np.ndarray, capacity: int,
                   steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for ``counts[length]`` pieces of each length."""
    bound, total = least_sequences(counts, capacity), int(counts @ np.arange(capacity + 1))
    incumbent = best_fit(counts, capacity)
    fewest = sum(times for _, times in incumbent)
    # One entry for each choice on the way down: the counts and plan before it, fillings to try
    # and how many were tried.  A plan is its last filling behind the plan before that one.
    # The first way down is free: it takes the best filling each time and uses up a length.
    stack, first = [(counts, None, 0, 0, None, 0)], True
    while stack and fewest > bound and steps:
        left, plan, used, waste, choices, tried = stack.pop()
        there = np.flatnonzero(left)
        if not len(there):
            if used < fewest:
                incumbent, fewest = [], used
                while plan:
                    plan, last = plan
                    incumbent.append(last)
                incumbent.reverse()
            first = False
            continue
        if choices is None:
            choices = islice(fillings(left, int(there[-1]), capacity), tried, None)
        steps -= not first
        filling = next(choices, ())
        if filling == ():
            continue
        stack.append((left, plan, used, waste, choices, tried + 1))
        if len(stack) > OPEN_LEVELS:  # listed again if the search returns there
            *level, _, done = stack[-OPEN_LEVELS - 1]
            stack[-OPEN_LEVELS - 1] = (*level, None, done)
        if filling is None:
            continue
        times = min(int(left[x]) // filling.count(x) for x in set(filling))
        lost = waste + times * (capacity - sum(filling))
        if total + lost > (fewest - 1) * capacity:  # cannot beat the incumbent with that waste
            times = max(0, ((fewest - 1) * capacity - total - waste)
                        // max(1, capacity - sum(filling)))
            if not times:
                stack.pop()  # later fillings waste as much or more
                first = False
                continue
            lost = waste + times * (capacity - sum(filling))
        after = left[:there[-1] + 1].copy()
        for x in set(filling):
            after[x] -= times * filling.count(x)
        stack.append((after, (plan, (filling, times)), used + times, lost, None, 0))
    return incumbent


def places(plan: list[tuple[Filling, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks go where: (length, from, to, each, sequence, offset)."""
    out, taken, sequence = [], defaultdict(int), 0
    for filling, times in plan:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            rank = taken[length]
            out.append((length, rank, rank + each * times, each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of (doc_id, piece, length, ...).

    Every piece gets a place; a sequence holds at most ``capacity`` tokens
    without gaps.  Pieces of one length are interchangeable: they are numbered
    in two steps, within hashed parts and by the parts' totals, so that a length
    shared by most pieces is spread too.  Other columns are kept.  An empty
    table gives an empty result; repeated rows are packed one by one.
    """
    spark = pieces.sparkSession
    pieces = settled(pieces, "packing")
    totals = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in totals.items():
        counts[length] = n
    where = spark.createDataFrame(
        places(plan_sequences(counts, capacity)),
        "_length long, _from long, _to long, _each long, _sequence long, _offset long")
    parts = max(1, int(counts.sum() ** 0.5))
    split = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (split.groupBy("length", "_part").agg(F.count("*").alias("_n"))
              .select("length", "_part", (F.sum("_n").over(
                  Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before")))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (split.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    turn = F.col("_rank") - F.col("_from")
    # The plan has a few rows for each length up to the capacity, however large the corpus.
    return (ranked.join(F.broadcast(where), (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(read_table(spark, folder, "documents"), path)
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("ids").alias("ids_crc32")))
