"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], training: Column,
                    rows: int) -> DataFrame:
    """(doc_id, text, *columns) of at most ``rows`` labelled training documents, picked by hash.

    Labels that are null are left out; of rows that share an id the smallest label
    and text count.
    """
    chosen = (labels.where(training & F.col("doc_id").isNotNull()).dropna(subset=columns)
              .groupBy("doc_id").agg(*[F.min(c).cast("int").alias(c) for c in columns])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``rows`` at most
            .groupBy("doc_id", *columns).agg(F.min("text").alias("text")))
