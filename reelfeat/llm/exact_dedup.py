"""Exact deduplication of arriving documents against an immutable snapshot.

A snapshot holds one entry for each distinct text and static binary-fuse
filters over their digests.  An arriving batch is first grouped by digest on
its own; the filters screen the distinct digests, and only those that may be in
the snapshot join its exact buckets, where the texts themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import fuse_filter
from reelfeat.llm.tables import SPACES, read_table, settled

#: Digests that one filter holds.
FILTER_KEYS = 100_000
#: Groups of ids, at most so many of which are sent to every task to pick out the texts to compare.
ID_GROUPS = 1 << 20


def normal_text(column) -> F.Column:
    """The text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), SPACES, " ")


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of every row, written once for all later steps."""
    return settled(docs.select("doc_id", F.sha2(normal_text(F.col("text")), 256)
                               .alias("text_sha256")), "exact-dedup")


def grouped(rows: DataFrame) -> DataFrame:
    """One entry for each distinct digest: (text_sha256, first_id, n, key)."""
    return rows.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")).withColumn(
        "key", F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long"))


@dataclass
class Snapshot:
    """Distinct texts of earlier documents: entries, and a filter for each of ``parts``."""

    entries: DataFrame
    filters: DataFrame
    parts: int


def take_snapshot(rows: DataFrame) -> Snapshot:
    """Freeze the digests of earlier documents."""
    entries = settled(grouped(rows), "exact-dedup")
    parts = -(-entries.count() // FILTER_KEYS) or 1

    def build(part: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = np.unique(table["key"].to_numpy()).view(np.uint64)
        return pa.table({"part": [part[0].as_py()], "filter": [fuse_filter.build(keys)]})

    filters = (entries.select(F.pmod("key", F.lit(parts)).alias("part"), "key")
               .groupBy("part").applyInArrow(build, "part long, filter binary"))
    return Snapshot(entries, settled(filters, "exact-dedup"), parts)


def screened(entries: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Entries of a new batch whose digest may be in the snapshot.

    Each part's entries are cut into slices of about ``FILTER_KEYS``, each of which
    gets the part's filter, so that a small snapshot spreads a large batch too.
    """
    schema = entries.schema
    slices = -(-entries.count() // (snapshot.parts * FILTER_KEYS)) or 1

    def probe(left: pa.Table, right: pa.Table) -> pa.Table:
        if not right.num_rows or not left.num_rows:
            return left.slice(0, 0).drop_columns(["part", "slice"])
        keys = left["key"].to_numpy().view(np.uint64)
        there = fuse_filter.contains(right["filter"][0].as_py(), keys)
        return left.filter(pa.array(there)).drop_columns(["part", "slice"])

    filters = snapshot.filters.withColumn(
        "slice", F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, slices - 1)))))
    return (entries.withColumns({"part": F.pmod("key", F.lit(snapshot.parts)),
                                 "slice": F.pmod(F.xxhash64("key"), F.lit(slices))})
            .groupBy("part", "slice").cogroup(filters.groupBy("part", "slice"))
            .applyInArrow(probe, schema))


def known_texts(entries: DataFrame, snapshot: Snapshot, new: DataFrame,
                earlier: DataFrame) -> DataFrame:
    """Entries whose text the snapshot has, byte for byte: (text_sha256, old_id, old_n, n, new_id)."""
    pairs = screened(entries, snapshot).select(
        "text_sha256", F.col("first_id").alias("new_id"), "n").join(
        snapshot.entries.select("text_sha256", F.col("first_id").alias("old_id"),
                                F.col("n").alias("old_n")), "text_sha256")
    pairs = settled(pairs, "exact-dedup")

    def text(docs: DataFrame, id_col: str, name: str) -> DataFrame:
        # Rows that share an id may differ in text: take the one with the pair's digest.
        wanted = pairs.select("text_sha256", F.col(id_col).alias("_id"))
        # Most texts are not wanted: ids in no wanted group stay out of the shuffle.
        groups = wanted.select(F.pmod(F.xxhash64("_id"), F.lit(ID_GROUPS)).alias("_group")).distinct()
        near = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(ID_GROUPS)).alias("_group"))
                .join(F.broadcast(groups), "_group", "left_semi"))
        return (near.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
                .select("text_sha256", normal_text(F.col("text")).alias(name))
                .where(F.sha2(name, 256) == F.col("text_sha256")).dropDuplicates(["text_sha256"]))

    return (pairs.join(text(new, "new_id", "_new"), "text_sha256")
            .join(text(earlier, "old_id", "_old"), "text_sha256")
            .where(F.col("_new") == F.col("_old")).drop("_new", "_old"))


def deduplicate(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Find the texts of ``new`` that ``earlier`` or ``new`` itself already holds.

    Returns a row for each row of both: (doc_id, keep_id, group_size, kept,
    text_sha256).  Texts are equal when they differ in white space only; null is
    empty.  The row with the smallest id of a group is kept; of repeated rows
    with that id all count as kept, as they are the same document.  Other
    columns are ignored.  Empty tables give no rows.
    """
    old_rows, new_rows = digests(earlier), digests(new)
    snapshot = take_snapshot(old_rows)
    entries = settled(grouped(new_rows), "exact-dedup")
    known = settled(known_texts(entries, snapshot, new, earlier), "exact-dedup")
    first, size = F.least("first_id", "other_id"), F.col("n") + F.coalesce("other_n", F.lit(0))

    def decided(rows: DataFrame, own: DataFrame, other: DataFrame) -> DataFrame:
        groups = own.join(other, "text_sha256", "left").select(
            "text_sha256", first.alias("keep_id"), size.alias("group_size"))
        return rows.join(groups, "text_sha256")

    rows = decided(old_rows, snapshot.entries, known.select(
        "text_sha256", F.col("new_id").alias("other_id"), F.col("n").alias("other_n"))).unionByName(
        decided(new_rows, entries, known.select(
            "text_sha256", F.col("old_id").alias("other_id"), F.col("old_n").alias("other_n"))))
    return rows.select("doc_id", "keep_id", "group_size",
                       F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earlier and the later half of a table by id, as snapshot and new batch."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5, 1000)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return docs.where(earlier), docs.where(~earlier)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`deduplicate` keeps, one for each text; all columns."""
    kept = (deduplicate(*halves(docs)).where("kept")
            .select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")))
    rows = docs.select(F.struct("*").alias("row"), F.sha2(normal_text(F.col("text")), 256).alias("sha"))
    # Repeated rows are kept together above: the first of them stays.
    return (rows.join(kept.distinct(), F.col("row.doc_id").eqNullSafe(F.col("id"))
                      & (F.col("sha") == F.col("digest"))).dropDuplicates(["id", "sha"]).select("row.*"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents; the later half arrives against the earlier."""
    return deduplicate(*halves(read_table(spark, folder, "documents")))
