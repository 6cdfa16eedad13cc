"""Substring deduplication: remove passages that occurred before, by seed and extend.

1. Winnowing picks seeds: of the word runs inside each window of 20 words the
   one with the smallest hash.  Equal windows pick equal seeds, so documents
   meet on seeds alone, about one for every seven words.
2. A seed seen twice is extended both ways over all windows that picked it.
   Occurrences with the same extended span form a group: whatever follows the
   group's first occurrence is repeated as a whole, without comparing pairs.
3. Where spans of one seed differ, at the ends of repeats, the first occurrence
   of each span is compared window by window.
4. The repeated windows of a document join to maximal repeats, whose words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import words as W
from reelfeat.llm.tables import read_table, settled

WINDOW_WORDS = 20
SEED_WORDS = 8
_PLACE = np.uint64(0xFFFFFFFF)


def picked_seeds(block: W.Block, window: int, seed_words: int):
    """For each seed of a block: its hash, the hash of its span, document, first window, windows."""
    words = W.split(block)
    hashed, document = W.hashes(block, words), words.document
    starts = np.flatnonzero(document[:max(0, len(hashed) - window + 1)] == document[window - 1:])
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    runs = W.grams(hashed, seed_words)
    # The smallest hash of each window, leftmost first: hash above, place below.
    ranked = runs & ~_PLACE | np.arange(len(runs), dtype=np.uint64)
    width, done = window - seed_words + 1, 1
    while done < width:
        step = min(done, width - done)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        done += step
    place = (ranked[starts] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    count = np.diff(np.concatenate([first, [len(starts)]]))
    at = starts[first]
    return (runs[place[first]], W.span_hashes(hashed, at, at + count + window - 1, 1),
            document[at], at - words.bounds[document[at]], count)


def seeds(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """(seed, span, doc_id, start, windows) for every picked seed of every text."""
    schema = f"seed long, span long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
             "start int, windows int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                seed, span, document, start, count = picked_seeds(block, window, seed_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.signed(seed)), pa.array(W.signed(span)),
                     batch.column(0).take(pa.array(document + block.first)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["seed", "span", "doc_id", "start", "windows"])

    return docs.mapInArrow(run, schema)


def by_document(rows: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    """Texts with the windows (start, windows) listed for them: (doc_id, text, starts, counts)."""
    lists = rows.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "windows")).alias("_list"))
    return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("_id")), how).select(
        "doc_id", "text", F.col("_list.start").alias("starts"), F.col("_list.windows").alias("counts"))


def _listed(batch: pa.RecordBatch, block: W.Block, words: W.Words) -> tuple[np.ndarray, ...]:
    """Documents, first words (numbered within the block) and window counts of a block's lists."""
    starts, counts = (batch.column(i).slice(block.first, block.size) for i in (2, 3))
    owner = np.repeat(np.arange(block.size), starts.value_lengths().fill_null(0).to_numpy())
    first = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return owner, first + words.bounds[owner], counts.flatten().to_numpy(zero_copy_only=False)


def single_windows(rows: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Every window of the listed spans: (window_a, window_b, doc_id, start), a 128-bit key."""
    schema = f"window_a long, window_b long, " \
             f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                words = W.split(block)
                owner, first, count = _listed(batch, block, words)
                total = np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(first, count) + np.arange(len(total)) - total
                owner = np.repeat(owner, count)
                keys = [W.signed(W.span_hashes(W.hashes(block, words, seed=i), at, at + window, i))
                        for i in (2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), batch.column(0).take(pa.array(owner + block.first)),
                     pa.array((at - words.bounds[owner]).astype(np.int32))],
                    names=["window_a", "window_b", "doc_id", "start"])

    return by_document(rows, docs, "inner").mapInArrow(run, schema)


def joined_by_key(found: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``found`` with the row of ``table`` (keys, n, ...) for its key; n: how often ``found`` has the key.

    A key with more than a thousandth of all rows is dealt to several tasks.
    There are fewer than a thousand such keys, so they can be broadcast.
    """
    total = table.agg(F.sum("n")).first()[0] or 1
    table = table.withColumn("_parts", F.ceil(F.col("n") * 1000 / F.lit(total)))
    hot = table.where("_parts > 1").select(*keys, "_parts")
    dealt = found.join(F.broadcast(hot), keys, "left").withColumn("_part", F.coalesce(
        F.pmod(F.xxhash64("doc_id", "start"), "_parts"), F.lit(0))).drop("_parts")
    parts = table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    return dealt.join(parts.drop("_parts"), [*keys, "_part"]).drop("_part")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS,
                     seed_words: int = SEED_WORDS) -> DataFrame:
    """Runs of windows whose words occurred before: (doc_id, start, windows)."""
    found = seeds(docs, window, seed_words)
    again = settled(found.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "substring-dedup")
    found = settled(joined_by_key(found, again, ["seed"]).drop("n"), "substring-dedup")
    place = F.struct("doc_id", "start")
    groups = settled(found.groupBy("seed", "span").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.count("*").alias("n")),
        "substring-dedup")
    repeats = groups.where("n > 1").select("seed", "span", "n", "first")
    later = (joined_by_key(found, repeats, ["seed", "span"])
             .where(place > F.struct("first.doc_id", "first.start"))
             .select("doc_id", "start", "windows"))
    several = (groups.groupBy("seed").agg(F.min("span").alias("a"), F.max("span").alias("b"))
               .where("a <> b").select("seed"))
    windows = settled(single_windows(groups.join(several, "seed").select("first.*"), docs, window),
                      "substring-dedup")
    firsts = windows.groupBy("window_a", "window_b").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    ends = (windows.join(firsts, ["window_a", "window_b"]).where(place > F.col("first"))
            .select("doc_id", "start", F.lit(1).alias("windows")))
    return later.unionByName(ends)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the words that any repeated window of ``window`` words covers.

    Returns (doc_id, text, n_words, n_removed) for each row of ``docs`` with
    (doc_id, text); ``text`` has the words left, one space apart.  The first
    occurrence stays: the one in the document with the smallest id, then the
    earliest in it.  Null and short texts lose nothing.  Rows that share an id
    count as one document and do not repeat each other; what goes from one goes
    from the same place of the other.  A null id comes first.  Other columns
    are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, " \
             "n_words long, n_removed long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                words = W.split(block)
                _, first, count = _listed(batch, block, words)
                n = len(words.starts)
                ends = np.minimum(first + count + window - 1, n)
                first = np.minimum(first, n)
                cover = np.cumsum(np.bincount(first, minlength=n + 1)
                                  - np.bincount(ends, minlength=n + 1))[:n]
                keep = cover == 0
                # Keep the bytes of kept words, and one space after all but a document's last.
                kept = np.flatnonzero(keep)
                document = words.document[kept]
                last = np.ones(len(kept), dtype=bool)
                last[:-1] = document[1:] != document[:-1]
                marks = np.zeros(len(block.data) + 2, dtype=np.int8)
                data = np.append(block.data, np.uint8(0x20))
                spaces = words.ends[kept[~last]]
                data[spaces] = 0x20
                np.add.at(marks, words.starts[kept], 1)
                np.add.at(marks, words.ends[kept] + ~last, -1)
                inside = np.cumsum(marks, dtype=np.int8)[:len(data)] > 0
                size = np.concatenate([[0], np.cumsum(inside)])[block.bounds]
                text = pa.Array.from_buffers(
                    pa.string(), block.size,
                    [None, pa.py_buffer(size.astype(np.int32).tobytes()),
                     pa.py_buffer(data[inside].tobytes())])
                total = np.diff(words.bounds)
                left = np.bincount(document, minlength=block.size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size), text,
                     pa.array(total.astype(np.int64)), pa.array((total - left).astype(np.int64))],
                    names=["doc_id", "text", "n_words", "n_removed"])

    return by_document(repeated_windows(docs, window), docs, "left").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 repeated words are gone."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
