"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfeat.operators import words as ops
from reelfeat.session import new_run_dir
from reelfeat.sources.readers import read_text_lines, scan_text


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with its line and 0-based position."""
    return ops.tokenize(read_text_lines(spark, folder), keep=("source", "line_no")) \
        .select("source", "line_no", "pos", "word")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) of every word of the corpus, unordered, nothing written."""
    return ops.word_count(read_text_lines(spark, folder))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word of the corpus and write the counts as a table."""
    run = new_run_dir(spark, "word_count")
    ops.word_count(read_text_lines(spark, folder)).write.parquet(f"{run}/counts")
    return spark.read.parquet(f"{run}/counts")


def word_count_files(spark: SparkSession, path: str, out: str,
                     line_sep: str | None = None) -> DataFrame:
    """Word count of plain text files, read line by line, written to ``out``."""
    ops.word_count(scan_text(spark, path, line_sep)).write.parquet(out)
    return spark.read.parquet(out)


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words with their rank, ties by word."""
    return ops.top_words(ops.word_count(read_text_lines(spark, folder)), n)


def source_keywords_job(spark: SparkSession, folder: str, k: int = 10,
                        target: str | None = None) -> DataFrame:
    """The ``k`` words that best tell each source file from the others, written as a table."""
    out = target or new_run_dir(spark, "source_keywords")
    ops.keywords(read_text_lines(spark, folder), "source", k).write.parquet(out)
    return spark.read.parquet(out)


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """(source, word, count): word counts within each source file."""
    return ops.word_count_by(read_text_lines(spark, folder), "source")
