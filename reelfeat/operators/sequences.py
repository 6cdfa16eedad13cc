"""Users' time-ordered liked-item sequences and their adjacent pairs.

A user's sequence is the items of their liked rows ordered by (ts, item),
repeats kept.  A very active user must not become one giant task, so hot
users (more than ``chunk_rows`` events) are split into *runs*: contiguous
slices of their time range holding about ``chunk_rows`` events each, cut
where the events are (from an exact histogram of fine time buckets).  A run
is a pure function of the row and exact per-user aggregates, so every
recomputation (a retried task, a second branch of the same plan) assigns the
same run.  Other users form a single run.

Work inside a run (ordering, positions, next item) is a window over
(user, run); runs are stitched together with a small per-run summary
(length, first and last item), whose window is partitioned by user and
holds one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfeat.operators.joins import join_small
from reelfeat.operators.ratings import positive_ratings


def liked_events(valid: DataFrame, min_rating: float = 3.5) -> DataFrame:
    """(user_id, ts, movie_id) of valid rows worth at least ``min_rating``."""
    return positive_ratings(valid, min_rating).select("user_id", "ts", "movie_id")


CHUNK_ROWS = 1_000_000
# Fine time buckets per expected run, and sub-buckets of a fine bucket that
# alone holds more than a run's events: runs are filled from a histogram of
# these, so a burst of activity spreads over several runs.
FINE_PER_RUN = 16
SUB_PER_FINE = 64


def _runs(events: DataFrame, user: str, ts: str, item: str, chunk_rows: int) -> DataFrame:
    """Events with a deterministic ``run`` number (0 for users of at most ``chunk_rows`` events).

    A hot user's time range is cut into ``FINE_PER_RUN`` fine buckets per
    expected run, and every fine bucket holding more than ``chunk_rows``
    events into ``SUB_PER_FINE`` sub-buckets.  The exact event count of each
    (bucket, sub-bucket) gives, through a running sum over the user's
    histogram, the run it falls in (the running count before it divided by
    ``chunk_rows``).  Runs therefore follow where the events are, not the
    clock; only a single sub-bucket holding many events (e.g. one second)
    stays in one run.  The histogram has at most about
    ``FINE_PER_RUN + SUB_PER_FINE`` rows per run.
    """
    ev = events.select(user, ts, item)
    hot = (ev.groupBy(user).agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("t0"),
                                F.max(ts).alias("t1"))
           .where(F.col("n") > F.lit(chunk_rows))
           .select(user, "t0", (F.col("t1") - F.col("t0") + 1).alias("span"),
                   (F.ceil(F.col("n") / F.lit(chunk_rows)) * F.lit(FINE_PER_RUN)).alias("fines")))
    # One small job sizes the hot-user table: without hot users every event
    # is in run 0 and the plan stays a single pass; otherwise the count
    # decides whether the table is broadcast.
    n_hot = hot.count()
    if n_hot == 0:
        return ev.select(user, ts, item, F.lit(0).alias("run"), F.lit(False).alias("hot"))
    placed = join_small(ev, hot, on=user, how="left", small_rows=n_hot)
    # integer arithmetic: scaled = offset * fines, bucket = scaled div span
    scaled = (F.col(ts) - F.col("t0")).cast("long") * F.col("fines").cast("long")
    hot_ev = (placed.where(F.col("t0").isNotNull())
              .withColumn("fine", F.floor(scaled / F.col("span")).cast("long"))
              .withColumn("sub", F.floor((scaled - F.col("fine") * F.col("span"))
                                         * F.lit(SUB_PER_FINE) / F.col("span")).cast("long")))
    dense = (hot_ev.groupBy(user, "fine").agg(F.count(F.lit(1)).alias("c"))
             .where(F.col("c") > F.lit(chunk_rows)).select(user, "fine", F.lit(True).alias("dense")))
    keyed = (join_small(hot_ev, dense, [user, "fine"], how="left")
             .withColumn("sub", F.when(F.col("dense"), F.col("sub")).otherwise(F.lit(0))))
    before = (Window.partitionBy(user).orderBy("fine", "sub")
              .rowsBetween(Window.unboundedPreceding, -1))
    bucket_runs = (keyed.groupBy(user, "fine", "sub").agg(F.count(F.lit(1)).alias("c"))
                   .withColumn("run", F.floor(F.coalesce(F.sum("c").over(before), F.lit(0))
                                              / F.lit(chunk_rows)).cast("int"))
                   .select(user, "fine", "sub", "run"))
    hot_runs = join_small(keyed, bucket_runs, [user, "fine", "sub"], how="left").select(
        user, ts, item, "run", F.lit(True).alias("hot"))
    cold = placed.where(F.col("t0").isNull()).select(
        user, ts, item, F.lit(0).alias("run"), F.lit(False).alias("hot"))
    return cold.unionByName(hot_runs)


def run_positions(events: DataFrame, user: str = "user_id", ts: str = "ts",
                  item: str = "movie_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each event with its run, 1-based position inside the run and the run's next item."""
    w = Window.partitionBy(user, "run").orderBy(ts, item)
    return (_runs(events, user, ts, item, chunk_rows)
            .withColumn("run_pos", F.row_number().over(w))
            .withColumn("next_item", F.lead(item).over(w)))


def run_summary(positioned: DataFrame, user: str = "user_id", ts: str = "ts",
                item: str = "movie_id") -> DataFrame:
    """Per (user, run) of split users: length, position offset of the run in the
    user's sequence, last item, and the first item of the user's next run (null
    for the last run).  Users kept whole need no stitching and are left out."""
    order = F.struct(ts, item)
    per_run = (positioned.where(F.col("hot")).groupBy(user, "run")
               .agg(F.count(F.lit(1)).alias("run_len"),
                    F.min_by(item, order).alias("first_item"),
                    F.max_by(item, order).alias("last_item")))
    w = Window.partitionBy(user).orderBy("run")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (per_run
            .withColumn("offset", F.coalesce(F.sum("run_len").over(before), F.lit(0)))
            .withColumn("next_first", F.lead("first_item").over(w)))


def adjacent_pairs(events: DataFrame, user: str = "user_id", ts: str = "ts",
                   item: str = "movie_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(user_id, pos, src, dst): every consecutive pair of each user's sequence.

    ``pos`` is the 1-based position of ``src``; items are decimal strings.
    Sequences of one item give no pairs; an item following itself gives src = dst.
    """
    positioned = run_positions(events, user, ts, item, chunk_rows)
    summary = run_summary(positioned, user, ts, item)
    inner = positioned.where(F.col("next_item").isNotNull())
    offsets = summary.select(user, "run", "offset")
    inner_pairs = join_small(inner, offsets, [user, "run"], how="left").select(
        user, (F.coalesce(F.col("offset"), F.lit(0)) + F.col("run_pos")).cast("int").alias("pos"),
        F.col(item).cast("string").alias("src"),
        F.col("next_item").cast("string").alias("dst"))
    seams = summary.where(F.col("next_first").isNotNull()).select(
        user, (F.col("offset") + F.col("run_len")).cast("int").alias("pos"),
        F.col("last_item").cast("string").alias("src"),
        F.col("next_first").cast("string").alias("dst"))
    return inner_pairs.unionByName(seams)


def transition_pairs(events: DataFrame, user: str = "user_id", ts: str = "ts",
                     item: str = "movie_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(src, dst) of every consecutive pair as plain items, without positions (no offset join needed)."""
    positioned = run_positions(events, user, ts, item, chunk_rows)
    summary = run_summary(positioned, user, ts, item)
    inner = positioned.where(F.col("next_item").isNotNull()).select(
        F.col(item).alias("src"), F.col("next_item").alias("dst"))
    seams = summary.where(F.col("next_first").isNotNull()).select(
        F.col("last_item").alias("src"), F.col("next_first").alias("dst"))
    return inner.unionByName(seams)


def user_sequences(events: DataFrame, user: str = "user_id", ts: str = "ts",
                   item: str = "movie_id", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(user_id, sequence array<string>, length): each user's items in (ts, item) order.

    Runs are sorted in parallel; the per-user step only concatenates sorted runs.
    Sequences are never cut, so one output row holds a whole history.
    """
    runs = (_runs(events, user, ts, item, chunk_rows)
            .groupBy(user, "run")
            .agg(F.array_sort(F.collect_list(F.struct(ts, item))).alias("events")))
    joined = (runs.groupBy(user)
              .agg(F.array_sort(F.collect_list(F.struct("run", "events"))).alias("runs")))
    seq = F.transform(F.flatten(F.transform("runs", lambda r: r["events"])),
                      lambda e: e[item].cast("string"))
    return joined.select(user, seq.alias("sequence")).withColumn(
        "length", F.size("sequence").cast("int"))


def sequence_to_text(seq: str = "sequence", sep: str = " "):
    """A sequence as one sentence of ``sep``-joined items."""
    return F.array_join(F.col(seq), sep)


def text_to_sequence(text: str = "sentence", sep: str = " "):
    """A sentence split back into items at each ``sep``."""
    return F.split(F.col(text), _regex_escape(sep), -1)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
