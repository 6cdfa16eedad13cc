"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the words of
the text and the probabilities that the chain gave to the earlier categories.
In training these are out-of-fold: they come from models that have not seen the
document, so later models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import words as W
from reelfeat.llm.samples import labelled_sample
from reelfeat.llm.tables import read_table, training_rows

#: Labelled documents to learn from, at most, and words that each model looks at.
SAMPLE, FEATURES = 20_000, 400
FOLDS, PENALTY = 5, 0.01
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class Link:
    """One category's model: word hashes in order, their weights, those of earlier categories."""

    category: str
    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


def text_words(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """(document, word hash) of every word, as runs of letters in lower case (A-Z)."""
    words = W.split(block, _NOT_LETTER)
    return words.document, W.hashes(block, words, lower=True)


def presence(document: np.ndarray, hashed: np.ndarray, size: int, words: np.ndarray) -> np.ndarray:
    """Which of the sorted ``words`` each document has."""
    out = np.zeros((size, len(words)), dtype=np.float32)
    if len(words):
        at = np.minimum(np.searchsorted(words, hashed), len(words) - 1)
        hit = words[at] == hashed
        out[document[hit], at[hit]] = 1
    return out


def telling_words(document: np.ndarray, hashed: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between the classes, by standard errors."""
    # Each word once for a document: the two hashed together tell the pairs apart.
    _, first = np.unique(hashed + W.mix(document.astype(np.uint64)), return_index=True)
    words, at = np.unique(hashed[first], return_inverse=True)
    positive = label[document[first]]
    a, n = np.bincount(at, positive, len(words)), np.bincount(at, minlength=len(words))
    yes, no = max(label.sum(), 1), max(len(label) - label.sum(), 1)
    share = n / len(label)
    strength = np.abs(a / yes - (n - a) / no) / np.sqrt(
        np.maximum(share * (1 - share), 1e-9) * (1 / yes + 1 / no))
    strength[n < 5] = 0
    best = np.argsort(-strength, kind="stable")[:FEATURES]
    return np.sort(words[best[strength[best] > 4]])


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def chained(link: Link, document: np.ndarray, hashed: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Probabilities of one category, given those of the earlier ones."""
    value = (presence(document, hashed, len(earlier), link.words) @ link.weights
             + earlier @ link.earlier + link.constant)
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def learn(category: str, document: np.ndarray, hashed: np.ndarray, label: np.ndarray,
          earlier: np.ndarray) -> Link:
    words = telling_words(document, hashed, label)
    weights, constant = logistic(
        np.hstack([presence(document, hashed, len(label), words), earlier]), label)
    return Link(category, words, weights[:len(words)], weights[len(words):], constant)


def train_chain(texts: pa.Array, labels: dict[str, np.ndarray]) -> list[Link]:
    """One model for each category, in the order of ``labels``."""
    parts = [(d + b.first, h) for b in W.blocks(texts) for d, h in [text_words(b)]]
    document, hashed = (np.concatenate(x) for x in zip(*parts, strict=True))
    n, chain = len(texts), []
    fold = np.arange(n) % FOLDS
    earlier = np.zeros((n, 0))
    for category, label in labels.items():
        chain.append(learn(category, document, hashed, label, earlier))
        out = np.zeros(n)
        for k in range(min(FOLDS, n)):
            rows = np.flatnonzero(fold != k)
            number = np.full(n, -1)
            number[rows] = np.arange(len(rows))
            own = number[document] >= 0
            part = learn(category, number[document[own]], hashed[own], label[rows], earlier[rows])
            out[fold == k] = chained(part, document, hashed, earlier)[fold == k]
        earlier = np.column_stack([earlier, out])
    return chain


def fit(sample: DataFrame, categories: list[str]) -> list[Link]:
    """Train the chain on a bounded sample of (text, *categories), in one task."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        chain = train_chain(table["text"], {c: table[c].to_numpy().astype(float) for c in categories})
        return pa.table({"chain": [pickle.dumps(chain)]})

    rows = sample.groupBy().applyInArrow(run, "chain binary").collect()
    return pickle.loads(rows[0][0]) if rows else []


def score_toxicity(docs: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """(doc_id, *categories): each category's probability for each row, over its whole text.

    Null and empty texts get what the chain gives to a text without words.
    Without any labelled text to learn from, every probability is 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                document, hashed = text_words(block)
                found = np.zeros((block.size, 0))
                for link in chain:
                    found = np.column_stack([found, chained(link, document, hashed, found)])
                if not chain:
                    found = np.zeros((block.size, len(categories)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size), *map(pa.array, found.T.copy())],
                    names=["doc_id", *categories])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"`{c}` double" for c in categories))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; every third by hash is held out of training.

    The labels know two categories: general quality comes first in the chain,
    toxicity second.
    """
    docs, categories = read_table(spark, folder, "documents"), ["quality", "toxic"]
    training = training_rows("doc_id", 3, 1)
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), categories, training, SAMPLE)
    return score_toxicity(docs, fit(sample, categories), categories).select(
        "doc_id", (~training).alias("held_out"), F.col("quality").alias("quality_score"),
        F.col("toxic").alias("score"), (F.col("toxic") >= 0.5).cast("int").alias("predicted"))
