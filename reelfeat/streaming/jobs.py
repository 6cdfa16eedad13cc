"""Structured Streaming jobs over the rating feed and text lines.

Every job checkpoints its progress and state below ``checkpoint``; restarting
with the same folder resumes without losing or repeating input.  Stateful
operators keep their state in the RocksDB state store, so state larger than
memory spills to local disk and is checkpointed with the query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelfeat.functions import ratings as R
from reelfeat.functions.text import split_words
from reelfeat.operators.ratings import FEED_COLUMNS
from reelfeat.streaming.batches import changes_to, has_batch, newest, read_batches, summed, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Write the changes of a batch instead of whole files, and don't look a key up just to count keys.
ROCKSDB_SETTINGS = {"changelogCheckpointing.enabled": "true", "trackTotalNumberOfRows": "false"}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store, set for large states, unless the session chose otherwise."""
    for name, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(f"spark.sql.streaming.stateStore.rocksdb.{name}", None) is None:
            spark.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{name}", value)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Drop re-deliveries: a streaming de-duplication over all five columns.

    A row is kept the first time it arrives, however late, and a re-delivery at
    any delay meets it in the state.  The state therefore grows with the feed;
    RocksDB keeps it on disk, spread over the shuffle partitions.
    """
    return feed.select(*FEED_COLUMNS).dropDuplicates(FEED_COLUMNS)


def new_rows(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Distinct ``rows`` that ``earlier`` lacks; nulls are equal.

    Equal rows arrived at the same ``ingested_at``, so of ``earlier`` only the span of that time
    that ``rows`` cover is read, which is little when a feed comes in about that order.
    """
    micros = F.unix_micros("ingested_at")
    low, high, unknown = rows.agg(F.min(micros), F.max(micros), F.count_if(micros.isNull())).first()
    span = F.lit(False) if low is None else F.col("ingested_at").between(
        *(F.timestamp_micros(F.lit(x)) for x in (low, high)))
    if unknown:
        span = span | F.col("ingested_at").isNull()
    old = earlier.where(span).select(*[F.col(c).alias(f"_{c}") for c in rows.columns])
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns])
    return rows.distinct().join(old, same, "left_anti")


def valid_stream(feed: DataFrame) -> DataFrame:
    """Distinct valid rows with the numeric rating in ``value``."""
    return (distinct_feed(feed).where(R.is_valid_rating_row())
            .withColumn("value", R.rating_value("rating")))


def state_partitions(spark: SparkSession) -> int:
    """Parts that a new stream's state is kept in: two for each core, or fewer if the session shuffles to fewer."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool, **sink):
    """Start the stream.  Every part of the state is opened and committed in every batch, however
    little it changes, so there are few of them; a checkpoint keeps the number it began with."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, state_partitions(df.sparkSession))  # the stream copies the settings when it starts
    try:
        if "foreach_batch" in sink:
            return w.foreachBatch(sink["foreach_batch"]).start()
        return w.format(sink.get("format", "parquet")).start(sink["path"])
    finally:
        conf.set(name, before)


CLEAN_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, ingested_at timestamp"
REJECTED_SCHEMA = "user_id bigint, movie_id bigint, rating string, ts bigint, ingested_at timestamp, reason string"


def start_ratings_ingest(feed: DataFrame, out: str, quarantine: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append clean typed rows to ``out`` and rejected rows (with reason) to ``quarantine``.

    Each micro-batch appends what is new in both its parts as write-once folders named
    by its id (read them with :func:`reelfeat.streaming.batches.read_batches`); a batch
    replayed after a restart adds nothing twice.  Re-deliveries are found in these
    folders, so there is no other record of the rows seen.  Valid ratings of one value are
    equal however typed.  Rows late in rating time are kept whatever their delay.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_batch(spark, out, batch_id) and has_batch(spark, quarantine, batch_id):
            return
        rows = batch.persist()
        clean = rows.where(R.is_valid_rating_row()).select(
            "user_id", "movie_id", R.rating_value("rating").alias("rating"), "ts", "ingested_at")
        rejected = (rows.withColumn("reason", R.rejection_reason())
                    .where(F.col("reason").isNotNull()))
        for part, target, schema in ((clean, out, CLEAN_SCHEMA), (rejected, quarantine, REJECTED_SCHEMA)):
            earlier = read_batches(spark, target, schema, before=batch_id)
            write_batch(new_rows(part, earlier), target, batch_id)
        rows.unpersist()

    return _start(feed.select(*FEED_COLUMNS), checkpoint, "append", available_now, foreach_batch=apply)


def start_latest_ratings(feed: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each (user, movie)'s latest valid rating in ``target``, whenever it is rated.

    A batch adds its own latest rating of each pair, and readers take the latest of
    these by (ts, ingested_at, value).  A late row older than the current one thus never
    replaces it.  The table is all the state there is, so a batch costs what it brings.
    """
    rows = feed.where(R.is_valid_rating_row()).withColumn("value", R.rating_value("rating"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_of(batch), target, batch_id)

    return _start(rows.select("user_id", "movie_id", "ts", "ingested_at", "value"), checkpoint, "append",
                  available_now, foreach_batch=apply)


def latest_of(ratings: DataFrame) -> DataFrame:
    """Each (user, movie)'s row with the greatest (ts, ingested_at, value)."""
    best = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "ingested_at", "value")).alias("best"))
    return best.select("user_id", "movie_id", "best.*")


def start_item_rating_stats(feed: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Maintain per-movie count, mean and sample variance of distinct valid rows."""
    use_rocksdb_state(feed.sparkSession)
    stats = (valid_stream(feed).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("value").alias("avg_rating"),
                  F.var_samp("value").alias("var_rating")))
    return _start(stats, checkpoint, "update", available_now,
                  foreach_batch=changes_to(target))


def start_word_count(lines: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running word counts of streamed text lines."""
    use_rocksdb_state(lines.sparkSession)
    counts = (lines.select(F.explode(split_words("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return _start(counts, checkpoint, "update", available_now,
                  foreach_batch=changes_to(target))


LATEST_SCHEMA = "user_id bigint, movie_id bigint, ts bigint, ingested_at timestamp, value double"
STATS_SCHEMA = "movie_id bigint, rating_count bigint, avg_rating double, var_rating double"
COUNT_SCHEMA = "word string, count bigint"
SEQUENCE_SCHEMA = "user_id bigint, sequence array<string>, length int"
EDGE_SCHEMA = "src string, dst string, weight bigint"


def _sequence_rows(events: DataFrame) -> DataFrame:
    ordered = F.array_sort(F.col("events"))
    seq = F.transform(ordered, lambda e: e["movie_id"].cast("string"))
    return events.select("user_id", seq.alias("sequence")).withColumn(
        "length", F.size("sequence").cast("int"))


def _pairs_of(sequences: DataFrame) -> DataFrame:
    n = F.greatest(F.size("sequence") - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice("sequence", 1, n).alias("src"),
                          F.slice("sequence", 2, n).alias("dst"))
    return sequences.select(F.explode(zipped).alias("p")).select("p.src", "p.dst")


def sequence_and_edge_sink(sequences_target: str, edges_target: str):
    """``foreachBatch`` keeping user sequences and the edge table consistent.

    Each batch carries the complete new sequences of users whose history
    changed.  Their old sequences' pairs count -1 and the new pairs +1 among the
    batch's changes to the edges, so a late row that lands mid-sequence replaces
    the pair it splits.  A replayed batch whose two folders exist is skipped.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if all(has_batch(spark, t, batch_id) for t in (sequences_target, edges_target)):
            return
        new = _sequence_rows(batch).cache()
        earlier = read_batches(spark, sequences_target, SEQUENCE_SCHEMA, before=batch_id)
        old = newest(earlier.join(new.select("user_id"), "user_id", "left_semi"), ["user_id"])
        changes = _pairs_of(new).withColumn("weight", F.lit(1)).unionByName(
            _pairs_of(old).withColumn("weight", F.lit(-1)))
        write_batch(new, sequences_target, batch_id)
        write_batch(summed(changes, ["src", "dst"], "weight"), edges_target, batch_id)
        new.unpersist()

    return apply


def start_user_sequences(feed: DataFrame, sequences_target: str, edges_target: str,
                         checkpoint: str, min_rating: float = 3.5,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain each user's (ts, movie)-ordered liked sequence and the transition edges.

    The aggregation state keeps every user's distinct liked rows; a late row is
    placed at its ts, not at the end.  A re-delivery equals a row of its user's
    set, so the feed needs no de-duplication state of its own.
    """
    use_rocksdb_state(feed.sparkSession)
    liked = feed.where(R.is_valid_rating_row() & (R.rating_value("rating") >= F.lit(min_rating)))
    events = liked.groupBy("user_id").agg(
        F.collect_set(F.struct("ts", "movie_id", "rating", "ingested_at")).alias("events"))
    return _start(events, checkpoint, "update", available_now,
                  foreach_batch=sequence_and_edge_sink(sequences_target, edges_target))


def start_daily_counts(feed: DataFrame, out: str, checkpoint: str, delay: str = "1 day",
                       available_now: bool = True) -> StreamingQuery:
    """Valid ratings per movie and UTC day of ts, finalized once the watermark passes.

    Rows whose rating time is older than the watermark (max ts seen minus
    ``delay``) are dropped; each (day, movie) count is appended once its day closes.
    Spark moves the watermark between micro-batches and drops late rows from the
    second one after it moved, so a late row counts as long as its day is open.
    Days still open when the feed ends are not in ``out``; they follow in a later run.
    """
    use_rocksdb_state(feed.sparkSession)
    rows = (feed.where(R.is_valid_rating_row())
            .withColumn("rated_time", F.timestamp_seconds("ts"))
            .withWatermark("rated_time", delay)
            .dropDuplicates(FEED_COLUMNS + ["rated_time"]))
    counts = (rows.groupBy(F.window("rated_time", "1 day").alias("day"), "movie_id")
              .agg(F.count(F.lit(1)).alias("ratings"))
              .select(F.to_date(F.col("day.start")).alias("day"), "movie_id", "ratings"))
    return _start(counts, checkpoint, "append", available_now, path=out)


def latest_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The table that :func:`start_latest_ratings` keeps."""
    return latest_of(read_batches(spark, target, LATEST_SCHEMA)).select(
        "user_id", "movie_id", F.col("value").alias("rating"), F.col("ts").alias("rated_at"))


def item_rating_stats(spark: SparkSession, target: str) -> DataFrame:
    """The table that :func:`start_item_rating_stats` keeps."""
    return newest(read_batches(spark, target, STATS_SCHEMA), ["movie_id"])


def word_counts(spark: SparkSession, target: str) -> DataFrame:
    """The table that :func:`start_word_count` keeps."""
    return newest(read_batches(spark, target, COUNT_SCHEMA), ["word"])


def user_sequences(spark: SparkSession, target: str) -> DataFrame:
    """The sequences that :func:`start_user_sequences` keeps."""
    return newest(read_batches(spark, target, SEQUENCE_SCHEMA), ["user_id"])


def transition_edges(spark: SparkSession, target: str) -> DataFrame:
    """The edges that :func:`start_user_sequences` keeps."""
    return summed(read_batches(spark, target, EDGE_SCHEMA), ["src", "dst"], "weight")


def clean_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows that :func:`start_ratings_ingest` has appended."""
    return read_batches(spark, target, CLEAN_SCHEMA).drop("_batch")


def run_until_done(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input, surfacing failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

