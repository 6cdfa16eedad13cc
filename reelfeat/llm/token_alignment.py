"""Alignment of two tokenizers' tokens over a corpus, and how often their ids go together.

Every text is encoded by a byte-level BPE (A) and a piece model (B).  The byte
offsets at which tokens of both end cut a text into groups; the two tokens that
close a group are linked.  Most groups are one token on either side with the
same bytes.  These follow from an array that gives the B id for each A id, so
they are counted in one vector of the vocabulary's length.  Only the links of
the other groups are shuffled as pairs of ids, once for each block of documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelfeat.llm import byte_bpe
from reelfeat.llm.tables import read_table, settled

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text bytes of the documents that are aligned, and later scored, together.
BLOCK_BYTES = 4 << 20
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class TokenPair:
    """Both tokenizers, their tokens' bytes, and the B id with the same bytes for each A id."""

    def __init__(self, definition: str, pieces: bytes):
        import sentencepiece

        self.a = byte_bpe.encoder(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes, self.b_bytes, by_bytes = self.a.token_bytes, [], {}
        for number in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(number)
            byte = BYTE_PIECE.fullmatch(piece)
            raw = bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()
            self.b_bytes.append(raw)
            if raw not in by_bytes or not byte:
                by_bytes[raw] = number
        self.size = len(self.b_bytes)
        self.a_lengths = self.a.lengths
        self.b_lengths = np.fromiter(map(len, self.b_bytes), np.int64, self.size)
        self.same = np.array([by_bytes.get(raw, -1) for raw in self.a_bytes], dtype=np.int64)
        # How each id is written within a group and at its side's end: A ids, then B ids.
        self.written = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(self.size) for end in ",;"]

    def regular(self, keys: np.ndarray) -> np.ndarray:
        """Whether a pair ``a * size + b`` is the identity map's: both tokens have the same bytes.

        Two linked tokens end together, so those of equal bytes are a group by themselves.
        """
        return self.same[keys // self.size] == keys % self.size

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both for the text after a space; none if either changes its bytes."""
        if not text:
            return [], []
        a, b = self.a.encode(" " + text, special=False), self.b.encode(text)
        raw = (" " + text).encode()
        if (b"".join(map(self.b_bytes.__getitem__, b)) != raw
                or b"".join(map(self.a_bytes.__getitem__, a)) != raw):
            return [], []
        return a, b


_PAIRS: dict[int, TokenPair] = {}


def _pair(files) -> TokenPair:
    key = hash(files.value)
    if key not in _PAIRS:
        _PAIRS[key] = TokenPair(*files.value)
    return _PAIRS[key]


def _bounds(lengths: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def align_block(pair: TokenPair, texts: list[str], digest: bool) -> dict[str, list | pa.Array]:
    """Columns for the texts of a block: counts, groups, and distinct links with their number."""
    encoded = [pair.encode(t) for t in texts]
    a = np.array([i for ids, _ in encoded for i in ids], dtype=np.int64)
    b = np.array([i for _, ids in encoded for i in ids], dtype=np.int64)
    a_bounds, b_bounds = _bounds([len(x) for x, _ in encoded]), _bounds([len(y) for _, y in encoded])
    a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
    ends = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, dtype=bool)
    ends[a_ends] = True
    b_last = np.flatnonzero(ends[b_ends])
    a_last = np.searchsorted(a_ends, b_ends[b_last])
    groups = np.searchsorted(a_last, a_bounds)  # texts end where both tokens end

    # Write the A ids of a group before its B ids.
    number = np.arange(len(a_last))
    a_group = np.repeat(number, np.diff(a_last, prepend=-1))
    b_group = np.repeat(number, np.diff(b_last, prepend=-1))
    order = np.zeros(len(a) + len(b), dtype=np.int64)
    before = np.concatenate([[0], b_last + 1])
    order[np.arange(len(a)) + before[a_group]] = 2 * a + np.isin(np.arange(len(a)), a_last, True)
    order[np.arange(len(b)) + a_last[b_group] + 1] = (
        2 * len(pair.a_bytes) + 2 * b + np.isin(np.arange(len(b)), b_last, True))
    written, bounds = [], (a_bounds + b_bounds).tolist()
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        text = "".join(map(pair.written.__getitem__, order[start:end].tolist()))[:-1]
        written.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)

    pairs = len(pair.a_bytes) * pair.size
    document = np.repeat(np.arange(len(texts)), np.diff(groups))
    links, times = np.unique(document * pairs + a[a_last] * pair.size + b[b_last], return_counts=True)
    offsets = pa.array(np.searchsorted(links, np.arange(len(texts) + 1) * pairs), pa.int32())
    n_groups = np.diff(groups)
    return {"n_a": np.diff(a_bounds), "n_b": np.diff(b_bounds), "n_groups": n_groups,
            "n_links": n_groups, "groups": written,
            "links": pa.ListArray.from_arrays(offsets, pa.array(links % pairs)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))}


def _blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of about ``block_bytes`` of text; a longer text has one of its own."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
    total, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < batch.num_rows:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + block_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def align(docs: DataFrame, byte_path: str, piece_path: str, digest: bool = False,
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align both tokenizers on every whole text.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).
    ``groups`` has ids as ``a1,a2|b1;a3|b2``, or with ``digest`` the SHA-256 of that.  A
    pair's count is the number of links in the corpus that hold it; ``count_sum``
    adds it up over a text's links, ``n_best`` counts the links whose pair is the
    most frequent of its B id, ties included.

    Texts that are null, empty or changed by a tokenizer have no tokens: zeros and
    ''.  Strings of special tokens are ordinary text.  Texts of any length are
    aligned whole; repeated rows are aligned one by one; other columns are not
    kept; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))  # two files, whatever the corpus
    counted = [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    key = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    many = T.ArrayType(T.LongType())
    schema = T.StructType([key, *counted, T.StructField("groups", T.StringType()),
                           T.StructField("links", many), T.StructField("times", many),
                           T.StructField("block", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _blocks(batch, block_bytes):
                made = align_block(_pair(files), part["text"].fill_null("").to_pylist(), digest)
                block += 1
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(v if isinstance(v, pa.Array) else pa.array(v)
                                       for v in made.values()),
                     pa.array(np.full(part.num_rows, block))], names=schema.fieldNames())

    aligned = settled(docs.select("doc_id", "text").mapInArrow(run, schema), "alignment")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(files)
        regular = np.zeros(len(pair.a_bytes), dtype=np.int64)
        for batch in batches:
            blocks = np.repeat(batch["block"].to_numpy(), batch["links"].value_lengths().to_numpy())
            links, times = (batch[c].flatten().to_numpy() for c in ("links", "times"))
            usual = pair.regular(links)
            np.add.at(regular, links[usual] // pair.size, times[usual])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[~usual]) for x in (blocks, links, times)], names=["block", "link", "n"])
        ids = np.flatnonzero(regular)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(ids), pa.int64()), pa.array(ids * pair.size + pair.same[ids]),
             pa.array(regular[ids])], names=["block", "link", "n"])

    found = settled(aligned.select("block", "links", "times")
                    .mapInArrow(count, "block long, link long, n long")
                    .groupBy("block", "link").agg(F.sum("n").alias("n")), "alignment")
    totals = found.groupBy("link").agg(F.sum("n").alias("total"))
    size, a_size = _pair(files).size, len(_pair(files).a_bytes)
    # At most one row for each id of a vocabulary goes to the driver.
    usual, best = np.zeros(a_size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for r in found.where("block is null").collect():
        usual[r["link"] // size] = r["n"]
    for r in totals.groupBy((F.col("link") % size).alias("b")).agg(F.max("total").alias("n")).collect():
        best[r["b"]] = r["n"]
    vectors = spark.sparkContext.broadcast((usual, best))

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        pair, (usual, best) = _pair(files), vectors.value
        rows = rows.combine_chunks()
        lengths = pc.list_value_length(rows["links"]).to_numpy()
        links, times = (pc.list_flatten(rows[c]).to_numpy() for c in ("links", "times"))
        counts = usual[links // pair.size]
        other = np.flatnonzero(~pair.regular(links))
        if len(other):
            known = known.sort_by("link")
            at = np.searchsorted(known["link"].to_numpy(), links[other])
            counts[other] = known["total"].to_numpy()[at]
        bounds = _bounds(lengths)
        sums = _bounds(counts * times)[bounds]
        bests = _bounds(times * (counts == best[links % pair.size]))[bounds]
        return pa.table([*(rows[f.name] for f in [key, *counted]), pa.array(np.diff(bests)),
                         pa.array(np.diff(sums)), rows["groups"]], names=result.fieldNames())

    result = T.StructType([key, *counted, T.StructField("n_best", T.LongType()),
                           T.StructField("count_sum", T.LongType()),
                           T.StructField("groups", T.StringType())])
    replies = found.where("block is not null").select("block", "link").join(totals, "link")
    return (aligned.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, result))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level BPE and the piece model on all documents, groups as digests."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_FILE),
                 os.path.join(tokenizers, PIECE_FILE), digest=True).withColumnRenamed(
        "groups", "groups_sha256")
