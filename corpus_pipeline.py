"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote and returns the same columns;
the last returns the token pieces with their ids and places in the training
sequences: a sequence's tokens are the ids of its pieces in order of ``offset``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import exact_dedup, language_id, mixing, near_dedup, packing
from reelfeat.llm.tables import read_table, settled


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language whose profile a text fits; drop texts that fit none.

    Texts without a letter, null and empty ones included, fit none.  Where no row has a
    ``lang`` to learn from, all texts with letters stay as they are.  Repeated rows are judged
    alike, other columns are kept, and an empty table stays empty.
    """
    profiles = settled(language_id.learn_profiles(docs), "language-id")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Columns of the caller's that are named like the results step aside.
    aside = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = language_id.identify(docs.withColumnsRenamed(aside), profiles).where(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= language_id.LEAST_FIT))
    return found.withColumn("lang", F.col("lang_pred")).select(
        *[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, that with the smallest id.

    Texts that differ in white space only are equal, null and empty ones too.  Of
    repeated rows one stays, with all its columns.  An empty table stays empty.
    """
    return exact_dedup.distinct_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Texts without a word, null ones included, are nobody's copy and stay, as do repeated
    rows of a document that stays.  Other columns are kept; an empty table stays empty.
    """
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat documents so that the sources have their target weights.

    A null source is one of its own.  Null and empty texts have no words and weigh
    nothing.  Rows that share an id appear equally often; an empty table stays empty.
    """
    return mixing.mixed_copies(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into token pieces and pack these into sequences.

    Null and empty texts are a piece with the end token alone, repeated rows are packed one
    by one, texts of any length are cut and kept whole.  Only the id is kept of a
    document's columns.  An empty table gives an empty result.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(packing.token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", exact_copies),
    ("near deduplication", near_copies),
    ("source mixing", source_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; an empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
