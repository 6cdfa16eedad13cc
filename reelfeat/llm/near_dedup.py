"""Near-duplicate groups by MinHash, banding and exact confirmation.

1. Every text becomes a signature of universal-hash minima over its distinct
   word shingles.  Texts with the same shingle set form a class with one leader.
2. Leaders that agree in a whole band of their signatures meet in a bucket.
   Each member is compared with the bucket's first leader, so a bucket costs as
   many pairs as it has members.
3. Likely pairs by signature are confirmed on the full shingle sets, and the
   links joined to components.
4. A group of texts that merely look alike by signature may hold several
   components.  Such groups are compared in full, block by block, and buckets
   that hold several groups pair by pair, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import words as W
from reelfeat.llm.components import connected_components, with_edges
from reelfeat.llm.tables import read_table, settled

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: 32 bands of 4 rows miss a pair at the similarity threshold once in 190,000.
BANDS, ROWS = 32, 4
#: How far below the threshold a signature may estimate a pair that is still confirmed on full
#: sets: more than five standard errors.
MARGIN = 0.2
#: Documents of a group of look-alikes that meet those of another block, or each other, in a task.
GROUP_BLOCK = 128
_HASH_BITS = 52  # the rest numbers the documents of a block
_HASH = np.uint64((1 << _HASH_BITS) - 1)


def shingles(block: W.Block, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingles of a block's documents, sorted: document number above, hash below.

    Words are lower-cased (A-Z).  A document of fewer words is one shingle.
    """
    words = W.split(block)
    hashed = W.hashes(block, words, lower=True)
    counts, document = np.diff(words.bounds), words.document
    runs = W.grams(hashed, length)
    same = document[:len(runs)] == document[length - 1:]
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = [W.mix(np.bitwise_xor.reduce(W.mix(hashed[a:b] + np.arange(b - a, dtype=np.uint64), 3),
                                         keepdims=True), int(b - a))
             for a, b in zip(words.bounds[short], words.bounds[short + 1], strict=True)]
    values = np.concatenate([runs[same], *whole]) & _HASH
    owner = np.concatenate([document[:len(runs)][same], short]).astype(np.uint64)
    return np.unique(values | owner << np.uint64(_HASH_BITS))


def sketch(docs: DataFrame) -> DataFrame:
    """A row for each text: a 128-bit key of its shingle set, the set's minima and their lowest bits.

    (doc_id, n_shingles, set_a, set_b, signature, low_a, low_b); a document
    without words has no signature.
    """
    size = BANDS * ROWS
    rng = np.random.default_rng(1)
    factor = rng.integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)
    shift = rng.integers(0, 1 << 63, size, dtype=np.uint64)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, " \
             "set_a long, set_b long, signature binary, low_a long, low_b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                keys = shingles(block)
                owner = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
                counts = np.bincount(owner, minlength=block.size)
                full = np.flatnonzero(counts)
                at = np.concatenate([[0], np.cumsum(counts[full])[:-1]]).astype(np.int64)
                value = W.mix(keys & _HASH)
                minima = np.zeros((len(full), size), dtype="<u4")
                sets = np.zeros((2, block.size), dtype=np.uint64)
                if len(full):
                    for i in range(size):
                        minima[:, i] = np.minimum.reduceat(
                            (value * factor[i] + shift[i]) >> np.uint64(32), at)
                    for i in range(2):
                        sets[i, full] = np.add.reduceat(W.mix(value, i + 5), at)
                low = np.zeros((block.size, 2), dtype="<i8")
                low[full] = np.packbits(minima & 1, axis=1).view("<i8")
                signature: list[bytes | None] = [None] * block.size
                for i, row in zip(full.tolist(), minima, strict=True):
                    signature[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size), pa.array(counts.astype(np.int64)),
                     pa.array(W.signed(sets[0])), pa.array(W.signed(sets[1])),
                     pa.array(signature, pa.binary()), *map(pa.array, low.T.copy())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "low_a", "low_b"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def likely(pairs: DataFrame, leaders: DataFrame, similarity: float) -> DataFrame:
    """Pairs (u, v) whose signatures agree nearly as often as the threshold asks."""
    size = BANDS * ROWS
    least = (similarity - MARGIN) * size

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, size)
                    for i in (2, 3))
            yield batch.filter(pa.array((a == b).sum(axis=1) >= least)).select([0, 1])

    one = leaders.select(F.col("doc_id").alias("u"), F.col("signature").alias("_one"))
    two = leaders.select(F.col("doc_id").alias("v"), F.col("signature").alias("_two"))
    joined = pairs.join(one, "u").join(two, "v").select("u", "v", "_one", "_two")
    return joined.mapInArrow(compare, pairs.select("u", "v").schema)


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (u, v) whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 64):
                batch = whole.slice(first, 64)
                one, two = (shingles(next(W.blocks(batch.column(i), 1 << 62))) for i in (2, 3))
                shift = np.uint64(_HASH_BITS)
                a, b, both = (np.bincount((x >> shift).astype(np.int64), minlength=batch.num_rows)
                              for x in (one, two, np.intersect1d(one, two, assume_unique=True)))
                yield batch.filter(pa.array((both > 0) & (100 * both >= percent * (a + b - both)))
                                   ).select([0, 1])

    one = docs.select(F.col("doc_id").alias("u"), F.col("text").alias("_one"))
    two = docs.select(F.col("doc_id").alias("v"), F.col("text").alias("_two"))
    joined = pairs.join(one, "u").join(two, "v").select("u", "v", "_one", "_two")
    return joined.mapInArrow(compare, pairs.select("u", "v").schema)


def first_pairs(buckets: DataFrame) -> DataFrame:
    """Every member of a bucket with the bucket's first one."""
    first = buckets.groupBy("bucket").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("_last"))
    return (buckets.join(first.where("v < _last"), "bucket").where("doc_id <> v")
            .select(F.col("doc_id").alias("u"), "v").distinct())


def mixed_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their own and the main one."""
    placed = (buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                  F.count("*").alias("n")).where("n > 1").drop("n"))
    return settled(placed.join(mixed, "bucket"), "near-dedup")


def centre_pairs(mixed: DataFrame) -> DataFrame:
    """Every member with one that a hash picks for its bucket, if not connected to it yet.

    The buckets of a large group of near copies pick different centres, which
    connects the group without comparing all of it.
    """
    centres = mixed.groupBy("bucket").agg(F.min_by(
        F.struct("doc_id", "component"), F.xxhash64("doc_id", "bucket")).alias("centre"))
    return (mixed.join(centres, "bucket").where("component <> centre.component")
            .select(F.greatest("doc_id", "centre.doc_id").alias("u"),
                    F.least("doc_id", "centre.doc_id").alias("v")).distinct())


def open_pairs(mixed: DataFrame, leaders: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a bucket that lie in different components and could be similar enough.

    The sizes of similar sets cannot differ by more than the threshold, and the
    lowest bits of their minima agree for half of the minima that differ: a pair
    leaves the join only within five standard errors of the threshold.
    """
    size, agree = BANDS * ROWS, (1 + similarity) / 2
    most = size * (1 - agree) + 5 * (size * agree * (1 - agree)) ** 0.5
    full = mixed.join(leaders.select("doc_id", "n_shingles", "low_a", "low_b"), "doc_id")
    outside = full.where("component <> main").select(
        "bucket", *[F.col(c).alias(f"_{c}") for c in ("doc_id", "component", "n_shingles", "low_a", "low_b")])
    differ = F.bit_count(F.col("low_a").bitwiseXOR(F.col("_low_a"))) + F.bit_count(
        F.col("low_b").bitwiseXOR(F.col("_low_b")))
    near = ((full["component"] != F.col("_component")) & (differ <= most)
            & ((full["component"] == F.col("main")) | (F.col("doc_id") < F.col("_doc_id")))
            & (F.least("n_shingles", "_n_shingles") >= similarity * F.greatest("n_shingles", "_n_shingles")))
    return (full.join(outside, (full["bucket"] == outside["bucket"]) & near)
            .select(F.greatest("doc_id", "_doc_id").alias("u"), F.least("doc_id", "_doc_id").alias("v"))
            .distinct())


def links_within(alike: DataFrame, components: DataFrame, docs: DataFrame,
                 similarity: float) -> DataFrame:
    """Links (u, v) between the components of each group of texts that look alike.

    A group is dealt into blocks, and each pair of blocks compares the full
    shingle sets of its documents at once.  Only one link leaves for any two
    components, however many pairs there are.
    """
    percent = round(100 * similarity)
    placed = (alike.select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
              .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = placed.groupBy("grp").agg(
        F.ceil(F.count("*") / GROUP_BLOCK).alias("parts"), F.min("component").alias("_a"),
        F.max("component").alias("_b")).where("_a <> _b").drop("_a", "_b")
    dealt = (placed.join(sizes, "grp").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
             .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select("grp", "doc_id", "component", F.least("part", "other").alias("one"),
                     F.greatest("part", "other").alias("two")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
        owners, values = [], []
        for block in W.blocks(table["text"]):
            keys = shingles(block)
            owners.append((keys >> np.uint64(_HASH_BITS)).astype(np.int64) + block.first)
            values.append(keys & _HASH)
        owner, value = np.concatenate(owners), np.concatenate(values)
        # Rows that share an id and a shingle set are compared once.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(value))])
        sets = np.diff(sums[np.searchsorted(owner, np.arange(table.num_rows + 1))])
        _, rows = np.unique(np.stack([ids, W.signed(sets)]), axis=1, return_index=True)
        ids, component, n = ids[rows], component[rows], len(rows)
        number = np.full(table.num_rows, -1)
        number[rows] = np.arange(n)
        owner, value = number[owner][number[owner] >= 0], value[number[owner] >= 0]
        size = np.bincount(owner, minlength=n)
        _, column, times = np.unique(value, return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
        order = np.argsort(column, kind="stable")
        order = order[column[order] >= 0]
        both = np.zeros((n, n), dtype=np.float32)
        for first in range(0, int(column.max(initial=-1)) + 1, 4096):  # shared shingles, in slices
            a, b = np.searchsorted(column[order], (first, first + 4096))
            there = np.zeros((n, 4096), dtype=np.float32)
            there[owner[order[a:b]], column[order[a:b]] - first] = 1
            both += there @ there.T
        u, v = np.nonzero((both > 0) & (100 * both >= percent * (size[:, None] + size - both))
                          & (component[:, None] > component))
        _, first = np.unique(np.stack([component[u], component[v]]), axis=1, return_index=True)
        return pa.table({"u": ids[u[first]], "v": ids[v[first]]})

    return (dealt.join(docs, "doc_id").select("grp", "one", "two", "doc_id", "component", "text")
            .groupBy("grp", "one", "two").applyInArrow(compare, "u long, v long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns (doc_id, n_shingles, component_id, kept) for each row of ``docs``
    with (doc_id, text): ``component_id`` is the smallest id reachable over
    links between texts whose shingle sets have at least ``similarity``
    (Jaccard), and ``kept`` marks the document with that id.  Texts that are
    null or have no words link to nothing.  Rows that share an id are one
    document, linked with whatever any of them resembles; rows with a null id
    stay alone.  Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    sketches = settled(sketch(docs), "near-dedup")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets have equal signatures.
    leaders = settled(full.groupBy("set_a", "set_b", "n_shingles", "signature", "low_a", "low_b")
                      .agg(F.min("doc_id").alias("doc_id")), "near-dedup")
    width = 4 * ROWS
    buckets = leaders.select("doc_id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)]
    )).alias("bucket"))

    def alike(pairs: DataFrame) -> DataFrame:
        return settled(likely(pairs, leaders, similarity), "near-dedup")

    def links(pairs: DataFrame) -> DataFrame:
        return settled(confirmed(pairs, docs, similarity), "near-dedup")

    close = alike(first_pairs(buckets))
    linked = connected_components(links(close))
    groups = settled(with_edges(linked, close), "near-dedup")
    # Centres picked by hash connect groups of look-alikes further.
    mixed = mixed_buckets(buckets, groups)
    groups = settled(with_edges(groups, alike(centre_pairs(mixed))), "near-dedup")
    inside = links_within(groups, linked, docs, similarity)
    mixed = mixed_buckets(mixed.select("bucket", "doc_id"), groups)  # groups have only grown
    across = links(alike(open_pairs(mixed, leaders, similarity)))
    # An id with several texts is in several classes, which it connects.
    classes = leaders.select("set_a", "set_b", F.col("doc_id").alias("leader"))
    members = settled(full.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
                      .select("doc_id", "leader"), "near-dedup")
    owners = members.groupBy("doc_id").agg(F.min("leader").alias("v"), F.max("leader").alias("_last"))
    shared = (members.join(owners.where("v < _last"), "doc_id").where("leader <> v")
              .select(F.col("leader").alias("u"), "v"))
    components = with_edges(linked, inside.unionByName(across).unionByName(shared))
    return (sketches.select("doc_id", "n_shingles")
            .join(owners.select("doc_id", F.col("v").alias("node")), "doc_id", "left")
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
