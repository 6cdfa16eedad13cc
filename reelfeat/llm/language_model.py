"""Log-probability of texts under a bigram model held in a log-frequency Bloom filter.

Words and bigrams are counted over all training texts.  Words keep exact counts.
Bigrams are stored in a Bloom filter once for each power of two that their count
reaches, from one on, so a count is read by probing one power after the other
until one is missing.

Counts and filter grow with the corpus, so they are never sent to every worker.
They are dealt over segments by hash.  Each block of texts sends every segment the
distinct words and bigrams that belong there, packed into one row, and gets packed
counts back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import words as W
from reelfeat.llm.tables import read_table, settled, training_rows

#: Bytes of text whose words and bigrams are looked up together; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
#: Bytes of text for each segment of the counts.
SEGMENT_BYTES = 8 << 20
BITS_PER_ENTRY, LEAST_BITS, PROBES = 24, 1 << 16, 6
#: Weight of the word frequencies against the bigram counts of a context.
PRIOR = 500.0
END = np.uint64(0x452821E638D01377)
_U = np.uint64


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased (A-Z), with one end after each document; token bounds."""
    hashed, sizes = [], []
    for block in W.blocks(texts):
        words = W.split(block)
        out = np.full(len(words.starts) + block.size, END, dtype=np.uint64)
        out[np.arange(len(words.starts)) + words.document] = W.hashes(block, words, lower=True)
        hashed.append(out)
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashed), np.concatenate([[0], *sizes]).cumsum()


def bigrams(hashed: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all neighbouring tokens, and the places of their second tokens."""
    second = np.ones(len(hashed), dtype=bool)
    second[bounds[:-1]] = False
    at = np.flatnonzero(second)
    return W.mix(hashed[at - 1] * _U(3) + hashed[at], 9), at


def _positions(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    hashed = W.mix(keys, level)
    step = (hashed >> _U(32)) | _U(1)
    for i in range(PROBES):
        yield (hashed + _U(i) * step) % _U(size)


def frequency_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Bits of a filter that stores every key for each level from 1 to its own."""
    bits = np.zeros(LEAST_BITS + BITS_PER_ENTRY * int(levels.sum()), dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _positions(keys[levels >= level], level, len(bits)):
            bits[at] = True
    return bits


def read_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which each key is stored, by probing level after level."""
    out = np.zeros(len(keys), dtype=np.uint8)
    left, level = np.arange(len(keys)), 1
    while len(left):
        hit = np.ones(len(left), dtype=bool)
        for at in _positions(keys[left], level, len(bits)):
            hit &= bits[at]
        left = left[hit]
        out[left] = level
        level += 1
    return out


def text_blocks(docs: DataFrame) -> DataFrame:
    """(block, docs, bytes): runs of whole documents as compressed Arrow tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = [], 0, TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema,
                                   options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in held:
                    out.write_batch(part)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([sink.getvalue().to_pybytes()]), pa.array([size])],
                ["block", "docs", "bytes"])

        for batch in batches:
            for part in W.blocks(batch.column("text")):
                if held and size + len(part.data) > BLOCK_BYTES:
                    yield flush()
                    size, block = 0, block + 1
                held.append(batch.slice(part.first, part.size))
                size += len(part.data)
        if held:
            yield flush()

    return docs.mapInArrow(run, "block long, docs binary, bytes long")


def _unpack(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values up to each end as packed bytes."""
    starts = [0, *ends[:-1].tolist()]
    return pa.array([values[a:b].tobytes() for a, b in zip(starts, ends.tolist(), strict=True)], pa.binary())


def lookups(blocks: DataFrame, segments: int) -> DataFrame:
    """(segment, block, words, word_n, pairs, pair_n): a block's distinct keys in each segment.

    Keys are in order and come with their number in the block's training texts.  Within a
    segment the lower half of a bigram's key tells it apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column("block"), batch.column("docs"), strict=True):
                docs = _unpack(docs)
                hashed, bounds = tokens(docs["text"])
                learn = np.repeat(docs["training"].to_numpy().astype(bool), np.diff(bounds))
                keys, second = bigrams(hashed, bounds)
                columns = [pa.array(np.arange(segments)), pa.array([block.as_py()] * segments)]
                for values, weights, kind in ((hashed, learn, np.uint64), (keys, learn[second], np.uint32)):
                    distinct, at = np.unique(values, return_inverse=True)
                    n = np.bincount(at, weights, len(distinct)).astype(np.uint32)
                    # Segments split the upper halves evenly, so they follow the keys' order.
                    segment = ((distinct >> _U(32)) * _U(segments)) >> _U(32)
                    ends = np.searchsorted(segment, np.arange(segments, dtype=np.uint64), "right")
                    columns += [_cut(distinct.astype(kind), ends), _cut(n, ends)]
                out = pa.table(columns, names=["segment", "block", "words", "word_n", "pairs", "pair_n"])
                some = pc.add(pc.binary_length(out["words"]),
                                      pc.binary_length(out["pairs"]))
                yield from out.filter(pc.greater(some, 0)).to_batches()

    return blocks.select("block", "docs").mapInArrow(
        run, "segment long, block long, words binary, word_n binary, pairs binary, pair_n binary")


def answers(asked: DataFrame) -> DataFrame:
    """(segment, block, counts, levels, total, known): the counts that each block asked for.

    A segment adds up its words and bigrams and reads the bigrams' counts from its filter.
    Its first row has its number of training tokens and of distinct ones.
    """

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words, at = np.unique(_joined(rows["words"], np.uint64), return_inverse=True)
        n = np.bincount(at, _joined(rows["word_n"], np.uint32), len(words)).astype(np.int64)
        pairs, pair_at = np.unique(_joined(rows["pairs"], np.uint32), return_inverse=True)
        pair_n = np.bincount(pair_at, _joined(rows["pair_n"], np.uint32), len(pairs))
        pairs, there = pairs.astype(np.uint64), pair_n > 0
        bits = frequency_filter(pairs[there], np.frexp(pair_n[there])[1])
        levels = read_levels(bits, pairs)
        first = np.arange(rows.num_rows) == 0
        return pa.table({
            "segment": rows["segment"], "block": rows["block"],
            "counts": _cut(n[at], _ends(rows["words"], 8)),
            "levels": _cut(levels[pair_at], _ends(rows["pairs"], 4)),
            "total": first * n.sum(), "known": first * np.count_nonzero(n)})

    return asked.groupBy("segment").applyInArrow(
        run, "segment long, block long, counts binary, levels binary, total long, known long")


def _ends(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.binary_length(packed).to_numpy().astype(np.int64).cumsum() // width


def score(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    The model learns from the rows where ``training`` is true.  To score other texts,
    add them to the corpus with ``training`` false.

    ``base_score`` sums log10 of the add-one word frequencies.  ``score`` adds
    ``PRIOR`` times the word's frequency to the count of its bigram, and divides
    by the count of the word before and ``PRIOR``.
    Null and empty texts are one end token.  Repeated rows each get a result.  A very long
    text is read whole by one task.  Without training rows every score is 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = settled(text_blocks(docs.select(
        "doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))), "language-model")
    size = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    found = settled(answers(lookups(blocks, size // SEGMENT_BYTES + 1)), "language-model")
    total, known = found.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "known")]).first()
    whole = total + known + 1

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        docs, right = _unpack(left["docs"][0]), right.sort_by("segment")
        hashed, bounds = tokens(docs["text"])
        count = _joined(right["counts"], np.int64)[np.unique(hashed, return_inverse=True)[1]]
        keys, at = bigrams(hashed, bounds)
        level = _joined(right["levels"], np.uint8)[np.unique(keys, return_inverse=True)[1]]
        base = np.log10((count + 1.0) / whole)
        before, after = count[at - 1], count[at]
        pair = np.minimum(np.where(level > 1, 0.7 * np.exp2(level, dtype=float), level),
                          np.minimum(before, after))
        own = base.copy()
        own[at] = np.log10((pair + PRIOR * (after + 1.0) / whole) / (before + PRIOR))
        sums = [np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), base, own)]
        return pa.table({"doc_id": docs["doc_id"], "n_tokens": np.diff(bounds), "n_known": sums[0],
                         "train_tokens": np.full(len(docs), total), "base_score": sums[1],
                         "score": sums[2]})

    return blocks.select("block", "docs").groupBy("block").cogroup(
        found.select("block", "segment", "counts", "levels").groupBy("block")).applyInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents; every seventh by hash is held out of training."""
    training = training_rows("doc_id", 7, 2)
    return score(read_table(spark, folder, "documents"), training).withColumn("held_out", ~training)
