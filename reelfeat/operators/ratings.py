"""Cleaning operators for the rating feed.

The feed repeats rows (exact re-deliveries), types ratings by hand and carries
null keys.  All downstream jobs start from :func:`valid_ratings`: the distinct
feed rows that pass validation, with the numeric rating in ``value``.

Scale notes: validation is a narrow filter that Catalyst pushes to the scan
(the null checks become Parquet ``PushedFilters``).  De-duplication is a hash
aggregate over all five columns, so its shuffle is keyed by the whole row and
stays balanced even when one movie holds a large share of the rows; a partial
aggregate removes copies inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.functions import ratings as R
from reelfeat.sources import durable

FEED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "ingested_at"]


def dedupe_feed(raw: DataFrame) -> DataFrame:
    """One row per distinct feed row with ``copies`` = its number of deliveries.

    Nulls compare equal, and every column counts (rating spacing included).
    """
    return raw.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Distinct valid feed rows, raw columns kept, numeric rating in ``value``."""
    return (raw.select(*FEED_COLUMNS)
            .where(R.is_valid_rating_row())
            .distinct()
            .withColumn("value", R.rating_value("rating")))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Distinct valid rows with ``rating`` replaced by its numeric value.

    Distinct again after typing, so ' 3.5' and '3.5' on otherwise equal rows
    become one clean row.
    """
    return (raw.select(*FEED_COLUMNS)
            .where(R.is_valid_rating_row())
            .select("user_id", "movie_id", R.rating_value("rating").alias("rating"),
                    "ts", "ingested_at")
            .distinct())


def quarantine_ratings(raw: DataFrame) -> DataFrame:
    """Distinct feed rows that fail validation, with the first failing reason."""
    return (raw.select(*FEED_COLUMNS)
            .withColumn("reason", R.rejection_reason())
            .where(F.col("reason").isNotNull())
            .distinct())


def positive_ratings(valid: DataFrame, min_rating: float = 3.5) -> DataFrame:
    """Valid rows the user liked: value at least ``min_rating`` (inclusive)."""
    return valid.where(F.col("value") >= F.lit(min_rating))


def rating_casts(raw: DataFrame) -> DataFrame:
    """Typed copies of the raw columns next to the raw ones, null where a value does not convert."""
    return raw.select(
        *FEED_COLUMNS,
        R.to_int32("user_id").alias("user_int"),
        R.to_int32("movie_id").alias("movie_int"),
        R.lenient_number("rating").alias("rating_value"),
        R.whole_number("rating").alias("rating_int"))


LATEST_STATE_COLUMNS = ["user_id", "movie_id", "ts", "ingested_at", "value"]


def merge_latest(current: DataFrame | None, batch_valid: DataFrame) -> DataFrame:
    """Upsert a batch of valid rows into a latest-rating state table.

    The state keeps, per (user, movie), the winning (ts, ingested_at, value),
    the least ts, and the set of distinct (ts, value) seen – so merging batches
    in any order, or a batch twice, gives the same table.
    """
    batch = (batch_valid.groupBy("user_id", "movie_id")
             .agg(F.max(F.struct("ts", "ingested_at", "value")).alias("best"),
                  F.min("ts").alias("first_ts"),
                  F.collect_set(F.struct("ts", "value")).alias("versions")))
    return batch if current is None else combined_states(current.unionByName(batch))


def combined_states(states: DataFrame) -> DataFrame:
    """One row for each (user, movie) from the states of any batches."""
    return (states.groupBy("user_id", "movie_id")
            .agg(F.max("best").alias("best"),
                 F.min("first_ts").alias("first_ts"),
                 F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions")))


def latest_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", "movie_id",
        F.col("best.value").alias("rating"),
        F.col("best.ts").alias("rated_at"),
        "first_ts",
        F.size("versions").cast("long").alias("n_ratings"))


def checked_feed(raw: DataFrame) -> DataFrame:
    """Every distinct feed row with its verdict: ``value`` if valid, else ``rating`` and ``reason``.

    Valid ratings compare by value, so ' 3.5' and '3.5' on otherwise equal rows
    are one row.  ``copies`` counts deliveries.  One shuffle serves the clean
    table, the quarantine and the report.
    """
    value = F.when(R.is_valid_rating_row(), R.rating_value("rating"))
    keys = ["user_id", "movie_id", "value", "rating", "ts", "ingested_at"]
    return (raw.select(*FEED_COLUMNS).withColumn("value", value)
            .withColumn("rating", F.when(F.col("value").isNull(), F.col("rating")))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("reason", F.when(F.col("value").isNull(), R.rejection_reason())))


def feed_report(checked: DataFrame) -> DataFrame:
    """Counts of one ingest from :func:`checked_feed`: rows read, distinct, kept, rejected, repeated."""
    return checked.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count("value").alias("kept"),
        F.count("reason").alias("rejected"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"))


def upsert_latest(spark: SparkSession, target: str, batch_valid: DataFrame) -> DataFrame:
    """Merge a batch of valid rows into the keyed latest-rating table at ``target``.

    A merge writes the batch's own keys only, next to the earlier batches
    (whose readers are never disturbed), and returns the current table, which
    one aggregate puts together.  Merging is commutative and idempotent, so
    re-running a batch changes nothing.
    """
    known = sorted(name for name in durable.children(spark, target) if name.startswith("v="))
    number = int(known[-1].removeprefix("v=")) + 1 if known else 1
    earlier = [path for name in known if (path := durable.complete_attempt(spark, f"{target}/{name}"))]
    path = durable.write_once(spark, f"{target}/v={number:06d}",
                              lambda: merge_latest(None, batch_valid.select(*LATEST_STATE_COLUMNS)))
    states = spark.read.parquet(*earlier, path)
    return latest_from_state(combined_states(states) if earlier else states)
