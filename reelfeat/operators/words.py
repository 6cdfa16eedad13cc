"""Word counting over text lines (see :mod:`reelfeat.functions.text` for the split rule).

Counting is a hash aggregate with map-side partial counts, so frequent words
(including the empty word) are folded inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfeat.functions.text import SEPARATORS, split_words


def tokenize(lines: DataFrame, line: str = "line", pattern: str = SEPARATORS,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, 0-based ``pos`` and ``word``."""
    return lines.select(*keep, F.posexplode(split_words(line, pattern)).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count(lines: DataFrame, line: str = "line", drop_empty: bool = False) -> DataFrame:
    """(word, count) over all lines; the output is unordered."""
    words = lines.select(F.explode(split_words(line)).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(lines: DataFrame, key: str, line: str = "line") -> DataFrame:
    """(key, word, count): word counts within each value of ``key`` (e.g. source file)."""
    words = lines.select(key, F.explode(split_words(line)).alias("word"))
    return words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))


def keywords(lines: DataFrame, key: str, k: int = 10) -> DataFrame:
    """(key, rank, word, count, sources, score): the ``k`` words that set each ``key`` apart.

    The score of a word is its count times the logarithm of how few keys have it.  Ties go to the
    smaller word (code points).
    """
    total = lines.agg(F.count_distinct(key)).first()[0]
    counts = word_count_by(lines, key).where(F.col("word") != "")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("sources"))
    score = F.round(F.col("count") * F.log((total + 1) / (F.col("sources") + 1)), 6)
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(key, "rank", "word", "count", "sources", "score"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """(rank, word, count) of the ``n`` most frequent words, ties by word (code points).

    ``orderBy(...).limit(n)`` plans as a per-partition take-ordered, so only
    ``n`` rows per partition move; ranking then runs over those ``n`` rows.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")
