"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams of a language or a document in order.
A document gets the language from whose profile its own n-grams are least out
of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfeat.llm import words as W
from reelfeat.llm.tables import read_table, settled, training_rows

PROFILE = 300
#: Score from which a text fits a profile.  Held-out texts in learned languages scored 0.41 or more;
#: nine in ten longer texts in a language that was not learned scored less than 0.28.
LEAST_FIT = 0.3
UNDETERMINED = "und"
_GRAM_BITS = 26

#: Bytes of letters in lower case; every other ASCII byte is a border between words.
_LETTER = np.zeros(256, dtype=np.uint64)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def gram_counts(block: W.Block, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, n-gram, count) of the runs of one to three bytes, borders at their ends only.

    ``owner`` numbers the documents; those with equal numbers are counted together.
    """
    padded = np.zeros(len(block.data) + block.size + 2, dtype=np.uint64)
    document = np.repeat(np.arange(block.size), np.diff(block.bounds))
    padded[np.arange(len(block.data)) + document + 1] = _LETTER[block.data]
    of = np.repeat(owner.astype(np.uint64), np.diff(block.bounds) + 1) << np.uint64(_GRAM_BITS)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    inner = b > 0
    keys = np.concatenate([
        (of | b)[inner],
        (of | np.uint64(1 << 24) | a << np.uint64(8) | b)[(a > 0) | inner],
        (of | np.uint64(2 << 24) | a << np.uint64(16) | b << np.uint64(8) | c)[inner]])
    keys, n = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(_GRAM_BITS)).astype(np.int64), \
        (keys & np.uint64((1 << _GRAM_BITS) - 1)).astype(np.int64), n


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """(lang, gram, rank): the ``size`` most frequent n-grams of each language, from all its texts.

    Rows with a null ``lang`` or text teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            number = names.indices.to_numpy()
            for block in W.blocks(batch.column(0)):
                owner, gram, n = gram_counts(block, number[block.first:block.first + block.size])
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(owner)), pa.array(gram), pa.array(n)],
                    names=["lang", "gram", "n"])

    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(run, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("rank", F.row_number().over(order) - 1)
            .where(F.col("rank") < size).select("lang", "gram", "rank"))


def identify(docs: DataFrame, profiles: DataFrame, keep: list[str] | None = None,
             size: int = PROFILE) -> DataFrame:
    """``lang_pred`` and ``score`` for every row of ``docs``, beside the columns to ``keep`` (all).

    ``score`` is 1 for a text whose n-grams stand as in the profile, and 0 where
    none is in it.  Texts that are null or have no letter are ``und`` with score
    0, and so is everything if no language was learned.  Equal distances go to
    the first language by name.  Columns named like the two results are replaced.
    """
    table = profiles.toPandas()  # ``size`` rows for each language
    langs = sorted(table["lang"].unique())
    grams = np.unique(table["gram"].to_numpy(np.int64))
    place = np.full((len(grams) + 1, len(langs)), size, dtype=np.int64)
    place[np.searchsorted(grams, table["gram"]), [langs.index(x) for x in table["lang"]]] = table["rank"]

    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not langs:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Numbered names keep any column of the caller's apart from these; the text travels once.
    sent = docs.select("text", letters, *[c for c in kept if c != "text"])
    sent = sent.toDF("text", "letters", *[f"c{i}" for i in range(len(sent.columns) - 2)])
    place_of = {c: i for i, c in enumerate(["text", None, *[c for c in kept if c != "text"]])}
    schema = sent.select(*[sent.columns[place_of[c]] for c in kept], F.lit("").alias("lang_pred"),
                         F.lit(0.0).alias("score")).schema
    for field in schema.fields:
        field.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(0)):
                document, gram, n = gram_counts(block, np.arange(block.size))
                order = np.lexsort((gram, -n, document))
                document, gram = document[order], gram[order]
                rank = np.arange(len(document)) - np.searchsorted(document, document)
                top = rank < size
                document, gram, rank = document[top], gram[top], rank[top]
                at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
                there = place[np.where(grams[at] == gram, at, len(grams))]
                off = np.where(there < size, np.abs(there - rank[:, None]), size)
                total = np.stack([np.bincount(document, off[:, i], block.size)
                                  for i in range(len(langs))], axis=1)
                most = size * np.maximum(1, np.bincount(document, minlength=block.size))
                rows = batch.slice(block.first, block.size)
                known = rows.column(1).to_numpy(zero_copy_only=False)
                best = np.where(known, total.argmin(axis=1), len(langs))
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(place_of[c]) for c in kept],
                     pa.array([*langs, UNDETERMINED]).take(pa.array(best)),
                     pa.array(np.where(known, 1 - total.min(axis=1) / most, 0.0))],
                    names=schema.fieldNames())

    return sent.mapInArrow(run, schema).toDF(*kept, "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; every fifth by hash is held out of training."""
    docs = read_table(spark, folder, "documents")
    training = training_rows("doc_id", 5, 0)
    profiles = settled(learn_profiles(docs.where(training)), "language-id")
    return identify(docs, profiles, keep=["doc_id"]).select(
        "doc_id", (~training).alias("held_out"), "lang_pred", "score")
