"""Shared table handling: reading the corpus tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.session import new_run_dir
from reelfeat.sources.readers import scan_parquet, table_path

#: Separators between words, as a Java pattern.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, name))


def settled(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def training_rows(id_col: str, modulus: int, held_out: int):
    """True where crc32 of the id's text leaves another remainder than ``held_out``.

    A null id counts as the empty text.
    """
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus != held_out
