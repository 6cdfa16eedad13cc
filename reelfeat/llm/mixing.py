"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / size of the source`` times.
Whole copies are given outright; the fractions are rounded in pairs: words of
probability move between two documents, in the direction a fair draw picks,
until one fraction is 0 or 1.  Each group of documents is left with one open
fraction at most, and a reduction tree pairs these in turn.  What rounding a
source's last document adds or takes is made up by smaller ones of its group,
so that small sources meet their targets too.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.llm import words
from reelfeat.llm.tables import WORD, read_table, settled

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Documents, and later open fractions, that one task pairs.
GROUP_ROWS = 1000


def target_sizes(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 most: float = MOST_COPIES) -> list[float]:
    """Share out ``share`` times all sizes by repeating weights, at most ``most`` times each size.

    What a full source cannot take goes to the others by weight, until none is over.
    """
    weight = [w for w, _ in zip(cycle(weights), sizes, strict=False)]
    left, targets, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weight[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def pivot(fraction: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Round fractions to 0 or 1, all but one at most, keeping their sum weighted by size.

    Documents without words cannot balance others: their own draw decides.
    """
    out = fraction.astype(float).copy()
    empty = size == 0
    out[empty] = draw[empty] < out[empty]
    held = -1
    for i in np.flatnonzero((out > 0) & (out < 1)).tolist():
        if held < 0:
            held = i
            continue
        p, q, a, b = out[held], out[i], float(size[held]), float(size[i])
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draw[i] * (up + down) < down:
            p, q = (1.0, q - up / b) if (1 - p) * a <= q * b else (p + up / a, 0.0)
        else:
            p, q = (0.0, q + down / b) if p * a <= (1 - q) * b else (p - down / a, 1.0)
        # Rounding noise must not leave a fraction that is whole in exact numbers.
        p, q = (float(round(x)) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        out[held], out[i] = p, q
        held = i if 0 < q < 1 else held if 0 < p < 1 else -1
    return out


def settle(part: np.ndarray, size: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Round what is still open, and let ``free`` documents make up for the words gained or lost.

    From large to small, a document appears once more or once less if that
    brings the sum closer to what it was.
    """
    out = np.round(part)
    over = float(((out - part) * size).sum())
    for i in np.flatnonzero(free & (part == out) & (size > 0)).tolist():
        change = float(size[i]) if out[i] == 0 else -float(size[i])
        if abs(over + change) < abs(over):
            out[i] = 1 - out[i]
            over += change
    return out


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        seed: int = 0) -> DataFrame:
    """How often each document appears in the mix.

    Returns (doc_id, source, size, source_size, target, copies), a row for each
    row of ``docs``: ``size`` counts the words (null text: 0), ``target`` is the
    words the whole source should give.  Sources follow each other by code
    point, null last.  Draws depend on the id and ``seed`` alone, so reruns
    agree; rows that share an id are rounded one by one.  One total for each
    source goes to the driver.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = settled(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mixing")
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
              .orderBy(F.col("source").asc_nulls_last()).collect())
    targets = target_sizes([r["source_size"] for r in totals], weights, share)
    plan = spark.createDataFrame(
        [(r["source"], r["source_size"], t, -(-r["n"] // GROUP_ROWS))
         for r, t in zip(totals, targets, strict=True)],
        "_source string, source_size long, target double, _groups long")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    names = ["doc_id", "source", "size", "source_size", "target"]
    level = (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id"))
             .select(*names, F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("part"),
                     "_hash", F.pmod("_hash", "_groups").alias("_group"), "_groups"))
    schema = level.schema

    def rounding(step: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        """Rounds a group; every step of the tree draws anew."""

        def round_group(rows: pd.DataFrame) -> pd.DataFrame:
            # Large documents first: the fraction left open then tends to be a small one's.
            rows = rows.sort_values(["size", "_hash", "doc_id"], ascending=False, kind="stable")
            draw = (words.mix(rows["_hash"].to_numpy().view(np.uint64), step) >> np.uint64(11)) / 2.0 ** 53
            before, size = rows["part"].to_numpy(), rows["size"].to_numpy()
            part = pivot(before, size, draw)
            if rows["_groups"].iat[0] <= 1:  # the source's last group
                part = settle(part, size, (before > 0) & (before < 1))
            return rows.assign(part=part)

        return round_group

    open_ = (F.col("part") > 0) & (F.col("part") < 1)
    done, groups = [], max([r["n"] for r in totals], default=1)
    while True:
        groups = -(-groups // GROUP_ROWS)
        level = settled(level.groupBy("source", "_group").applyInPandas(
            rounding(len(done)), schema), "mixing")
        done.append(level.where(~open_))
        if groups <= 1:
            break
        level = level.where(open_).withColumns({
            "_group": F.floor(F.col("_group") / GROUP_ROWS), "_groups": F.ceil(F.col("_groups") / GROUP_ROWS)})
    out = done[0]
    for rows in done[1:]:
        out = out.unionByName(rows)
    return out.select(*names, (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mixed_copies(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes them, same columns.

    Rows that share an id appear equally often.
    """
    copies = (mix(docs).groupBy(F.col("doc_id").alias("id"))
              .agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
