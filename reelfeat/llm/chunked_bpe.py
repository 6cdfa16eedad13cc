"""Byte-level BPE over a corpus, with chunks that documents share encoded once.

A rolling hash of the last bytes decides where a text is cut, so that equal
passages fall into equal chunks wherever they stand.  A worker encodes a chunk
when it first meets it and remembers its ids.  At a join between two chunks the
text is encoded again, outwards to the nearest places where the encodings on
both sides must agree with that of the whole text: a space between two visible
characters always begins a new word for the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelfeat.llm import byte_bpe, words
from reelfeat.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes under the rolling hash, least bytes between cuts, and one in how many places is a cut.
WINDOW, LEAST, EVERY = 32, 128, 1024
#: Bytes of chunks that a worker remembers before it starts anew.
MEMORY_BYTES = 48 << 20

# The rolling hash is the sum of a random value for each byte.
_VALUES = (words.mix(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
# Bytes that may belong to white space: ASCII white space, and the first and last bytes
# of longer white-space characters (U+0085, U+00A0, U+1680, U+2000 and following, U+3000).
_MAY_LEAD = np.zeros(256, dtype=bool)
_MAY_LEAD[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_MAY_END = np.zeros(256, dtype=bool)
_MAY_END[[*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def cut_places(data: np.ndarray) -> np.ndarray:
    """Where the bytes before a character make it the first of a new chunk."""
    if len(data) <= WINDOW:
        return np.zeros(0, dtype=np.int64)
    sums = np.cumsum(_VALUES[data[:-1]], dtype=np.uint32)
    sums[WINDOW:] -= sums[:-WINDOW].copy()
    places = np.flatnonzero(sums[WINDOW - 1:] < (1 << 32) // EVERY) + WINDOW
    places = places[data[places] & 0xC0 != 0x80]
    kept, last = [], 0
    for place in places.tolist():
        if place - last >= LEAST:
            kept.append(place)
            last = place
    return np.array(kept, dtype=np.int64)


def sure_borders(data: np.ndarray) -> np.ndarray:
    """Spaces between two visible characters: no token of any text spans their left side."""
    inner = (data[1:-1] == 0x20) & ~_MAY_END[data[:-2]] & ~_MAY_LEAD[data[2:]]
    return np.flatnonzero(inner) + 1


class ChunkEncoder:
    """Encodes texts from remembered chunks."""

    def __init__(self, bpe: byte_bpe.ByteBpe):
        self.bpe = bpe
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.size = 0

    def _chunk(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """A chunk's ids and the byte at which each of them begins, then the chunk's length."""
        found = self.known.get(raw)
        if found is None:
            ids = np.array(self.bpe.encode(raw.decode(), special=False), dtype=np.uint32)
            starts = np.zeros(len(ids) + 1, dtype=np.int64)
            np.cumsum(self.bpe.lengths[ids], out=starts[1:])
            if self.size > MEMORY_BYTES:
                self.known.clear()
                self.size = 0
            found = self.known[raw] = ids, starts
            self.size += len(raw) + 12 * len(ids)
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if self.bpe.ranked is None or any(s in text for s in self.bpe.special):
            return np.array(self.bpe.encode(text), dtype=np.uint32)
        raw = text.encode()
        data = np.frombuffer(raw, dtype=np.uint8)
        cuts = cut_places(data)
        if not len(cuts):
            return self._chunk(raw)[0]
        sure = np.concatenate([[0], sure_borders(data), [len(raw)]])
        agree_left = sure[np.searchsorted(sure, cuts, "right") - 1].tolist()
        agree_right = sure[np.searchsorted(sure, cuts)].tolist()
        parts, done = [], 0
        for start, end, low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(raw)],
                                         [0, *agree_right], [*agree_left, len(raw)], strict=True):
            if low > high:
                continue  # no place of agreement within this chunk: the repair goes on
            if low > done:
                repair = self.bpe.encode(raw[done:low].decode(), special=False)
                parts.append(np.array(repair, dtype=np.uint32))
            ids, starts = self._chunk(raw[start:end])
            first, last = np.searchsorted(starts, [low - start, high - start])
            parts.append(ids[first:last])
            done = high
        return np.concatenate(parts)


_CHUNKS: dict[int, ChunkEncoder] = {}


def _definition(frame: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as f:
        return frame.sparkSession.sparkContext.broadcast(f.read())  # the file, whatever the corpus


def _replaced(frame: DataFrame, column: str, made: T.StructField) -> T.StructType:
    return T.StructType([f for f in frame.schema.fields if f.name != column] + [made])


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text of every row by ``ids``: little-endian unsigned 32-bit token ids.

    Null texts count as empty and have no ids.  Texts of any length are encoded
    whole, strings of special tokens as those tokens.  Each row stands for itself, so
    repeated rows stay, other columns are kept (a column named ``ids`` is
    replaced), and an empty table gives an empty one.
    """
    definition = _definition(docs, tokenizer_path)
    rows = docs.drop("ids") if text_col != "ids" else docs
    schema = _replaced(rows, text_col, T.StructField("ids", T.BinaryType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _CHUNKS:
            _CHUNKS[key] = ChunkEncoder(byte_bpe.encoder(definition.value))
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                ids = [_CHUNKS[key].encode(t.as_py() or "").tobytes() for t in batch[text_col]]
                rest = batch.drop_columns([text_col])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(ids, pa.binary())],
                                                 names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``ids`` of every row by ``text``, special tokens included; null ids give ''."""
    definition = _definition(encoded, tokenizer_path)
    rows = encoded.drop("text")
    schema = _replaced(rows, "ids", T.StructField("text", T.StringType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.encoder(definition.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                texts = [bpe.decode(np.frombuffer(i.as_py() or b"", dtype="<u4"))
                         for i in batch["ids"]]
                rest = batch.drop_columns(["ids"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())],
                                                 names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ids = encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    marked = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(marked, path).select("doc_id", "n_tokens", "ids_sha256",
                                       F.sha2("text", 256).alias("decoded_sha256"))
