"""Text quality by a small byte-level convolutional network in numpy.

Filters slide over overlapping chunks of the whole text.  The strongest answer
of every filter anywhere in the document enters one logistic output.  The input
alphabet is the 256 byte values, twice: once for ordinary bytes, and once for
bytes of a word that repeats the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import words as W
from reelfeat.llm.samples import labelled_sample
from reelfeat.llm.tables import read_table, training_rows

CHUNK, STEP, FILTERS = 16, 4, 16
SYMBOLS = 513  # the last one fills up the end of a text
#: Labelled documents to learn from, at most.
SAMPLE = 6_000
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.02, 1e-4


@dataclass
class Network:
    """Filter weights by place in the chunk and symbol, and the output layer."""

    filters: np.ndarray  # (CHUNK, SYMBOLS, FILTERS)
    bias: np.ndarray     # (FILTERS,)
    output: np.ndarray   # (FILTERS + 1,), the last one is the constant


def symbols(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each filled up to whole steps and one chunk at least; chunk bounds."""
    words = W.split(block)
    hashed, document = W.hashes(block, words), words.document
    again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (document[1:] == document[:-1])) + 1
    marks = np.zeros(len(block.data) + 1, dtype=np.int16)
    np.add.at(marks, words.starts[again], 1)
    np.add.at(marks, words.ends[again], -1)
    raw = block.data + 256 * np.cumsum(marks[:-1], dtype=np.int16)
    size = np.diff(block.bounds)
    chunks = np.maximum(0, -(-(size - CHUNK) // STEP)) + 1
    # Every text takes the steps its chunks start at, and what the last chunk has beyond one.
    room = (chunks - 1) * STEP + CHUNK
    start = np.cumsum(room) - room
    out = np.full(int(room.sum()), SYMBOLS - 1, dtype=np.int16)
    out[np.arange(len(raw)) + np.repeat(start - block.bounds[:-1], size)] = raw
    at = np.repeat(start - STEP * (np.cumsum(chunks) - chunks), chunks) + STEP * np.arange(chunks.sum())
    return out[at[:, None] + np.arange(CHUNK)], np.concatenate([[0], np.cumsum(chunks)])


def answers(network: Network, chunks: np.ndarray) -> np.ndarray:
    """What each filter says to each chunk."""
    out = np.repeat(network.bias[None], len(chunks), axis=0)
    for i in range(CHUNK):
        out += network.filters[i][chunks[:, i]]
    return out


def probability(network: Network, strongest: np.ndarray) -> np.ndarray:
    value = np.maximum(strongest, 0) @ network.output[:-1] + network.output[-1]
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network by Adam on the log loss, several passes over the shuffled texts."""
    rng = np.random.default_rng(seed)
    rate = min(max(float(labels.mean()), 0.01), 0.99) if len(labels) else 0.5
    network = Network(rng.normal(0, 0.1, (CHUNK, SYMBOLS, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32),
                      np.append(rng.normal(0, 0.3, FILTERS), np.log(rate / (1 - rate))).astype(np.float32))
    values = [network.filters, network.bias, network.output]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    inputs = [symbols(b)[0] for t in texts for b in W.blocks(pa.array([t]), 1 << 62)]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), BATCH):
            picked = order[first:first + BATCH]
            chunks = np.concatenate([inputs[i] for i in picked])
            bounds = np.cumsum([0, *(len(inputs[i]) for i in picked)])
            said = answers(network, chunks)
            at = np.stack([a + said[a:b].argmax(axis=0) for a, b in zip(bounds, bounds[1:], strict=False)])
            strongest = np.take_along_axis(said, at, axis=0)
            active = np.maximum(strongest, 0)
            error = (probability(network, strongest) - labels[picked]) / len(picked)
            back = error[:, None] * network.output[:-1] * (strongest > 0)
            slope = [np.zeros_like(v) for v in values]
            for i in range(CHUNK):
                np.add.at(slope[0][i], (chunks[at, i], np.arange(FILTERS)), back)
            slope[1] += back.sum(axis=0)
            slope[2] += np.append(active.T @ error, error.sum())
            step += 1
            speed = RATE * (1 - epoch / EPOCHS)
            for value, grad, (mean, square) in zip(values, slope, moments, strict=True):
                grad += DECAY * value
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                value -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit(sample: DataFrame, label: str) -> Network:
    """Train on a bounded sample of (text, label), in one task."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        network = train(table["text"].fill_null("").to_pylist(), table[label].to_numpy().astype(float))
        return pa.table({"filters": [network.filters.tobytes()], "bias": [network.bias.tobytes()],
                         "output": [network.output.tobytes()]})

    rows = sample.groupBy().applyInArrow(run, "filters binary, bias binary, output binary").collect()
    if not rows:
        return Network(np.zeros((CHUNK, SYMBOLS, FILTERS), np.float32), np.zeros(FILTERS, np.float32),
                       np.zeros(FILTERS + 1, np.float32))
    filters, bias, output = (np.frombuffer(x, np.float32) for x in rows[0])
    return Network(filters.reshape(CHUNK, SYMBOLS, FILTERS), bias, output)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score): the probability of label 1 for each row, over its whole text.

    Null and empty texts are scored as a chunk of filling.  Without any
    labelled text to learn from, every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                chunks, bounds = symbols(block)
                said = np.concatenate([answers(shared.value, chunks[i:i + 16_384])
                                       for i in range(0, len(chunks), 16_384)])
                score = probability(shared.value, np.maximum.reduceat(said, bounds[:-1], axis=0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size), pa.array(score.astype(float))],
                    names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; every third by hash is held out of training."""
    docs = read_table(spark, folder, "documents")
    training = training_rows("doc_id", 3, 1)
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), ["quality"], training, SAMPLE)
    return score_quality(docs, fit(sample, "quality")).select(
        "doc_id", (~training).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
