"""Streaming jobs on small invented feeds delivered in several files."""

import datetime as dt
import subprocess

from reelfeat.sources import schemas
from reelfeat.streaming import jobs as stream
from reelfeat.streaming.batches import read_batches, write_batch
from reelfeat.streaming.sources import rating_feed_stream

T0 = dt.datetime(2024, 1, 1)


def fresh_dir() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


def deliver(spark, root, batches):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RATINGS).coalesce(1).write.parquet(f"{root}/slice={k}")


def test_redeliveries_count_once_and_late_ratings_stay(spark):
    run = fresh_dir()
    first = (1, 10, "4.0", 1_700_000_000, T0)
    late_rating = (1, 20, "3.5", 1_600_000_000, T0 + dt.timedelta(days=3))  # rated long before arrival
    deliver(spark, f"{run}/feed", [
        [first, first, (2, 10, "bad", 1_700_000_100, T0)],
        [late_rating, first],  # `first` re-delivered days later
    ])
    feed = rating_feed_stream(spark, f"{run}/feed")
    stream.run_until_done(stream.start_ratings_ingest(
        feed, f"{run}/clean", f"{run}/quarantine", f"{run}/ckpt"))
    clean = sorted(tuple(r) for r in stream.clean_ratings(spark, f"{run}/clean").collect())
    assert clean == [(1, 10, 4.0, 1_700_000_000, T0), (1, 20, 3.5, 1_600_000_000, late_rating[4])]
    bad = [r["reason"] for r in read_batches(spark, f"{run}/quarantine", "reason string").collect()]
    assert bad == ["bad_rating"]


def test_late_row_lands_mid_sequence_and_splits_edge(spark):
    run = fresh_dir()
    deliver(spark, f"{run}/feed", [
        [(1, 10, "4.0", 100, T0), (1, 30, "4.0", 300, T0)],
        [(1, 20, "5.0", 200, T0 + dt.timedelta(hours=1))],  # late: belongs between 10 and 30
    ])
    feed = rating_feed_stream(spark, f"{run}/feed")
    stream.run_until_done(stream.start_user_sequences(
        feed, f"{run}/seq", f"{run}/edges", f"{run}/ckpt"))
    seqs = stream.user_sequences(spark, f"{run}/seq").collect()
    assert [tuple(r) for r in seqs] == [(1, ["10", "20", "30"], 3)]
    edges = sorted(tuple(r) for r in stream.transition_edges(spark, f"{run}/edges").collect())
    assert edges == [("10", "20", 1), ("20", "30", 1)]


def test_sequences_keep_one_state_and_count_redeliveries_once(spark):
    run, row = fresh_dir(), (1, 10, "4.0", 100, T0)
    deliver(spark, f"{run}/feed", [
        [row, row, (1, 20, "4.0", 200, T0), (2, 10, "1.0", 100, T0)],
        [row, (1, 20, "4.5", 200, T0)],  # delivered again; rated again in the same second
    ])
    query = stream.start_user_sequences(
        rating_feed_stream(spark, f"{run}/feed"), f"{run}/seq", f"{run}/edges", f"{run}/ckpt")
    stream.run_until_done(query)
    assert [tuple(r) for r in stream.user_sequences(spark, f"{run}/seq").collect()] == [(1, ["10", "20", "20"], 3)]
    edges = sorted(tuple(r) for r in stream.transition_edges(spark, f"{run}/edges").collect())
    assert edges == [("10", "20", 1), ("20", "20", 1)]
    assert len(query.lastProgress["stateOperators"]) == 1


def test_state_has_few_parts_however_many_the_session_shuffles_to(spark):
    run, name = fresh_dir(), "spark.sql.shuffle.partitions"
    deliver(spark, f"{run}/feed", [[(1, 10, "4.0", 100, T0)]])
    before = spark.conf.get(name)
    spark.conf.set(name, 50)
    try:
        query = stream.start_user_sequences(
            rating_feed_stream(spark, f"{run}/feed"), f"{run}/seq", f"{run}/edges", f"{run}/ckpt")
        stream.run_until_done(query)
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    state, = query.lastProgress["stateOperators"]
    assert state["numShufflePartitions"] == 2 * spark.sparkContext.defaultParallelism


def test_latest_rating_ignores_older_late_row(spark):
    run = fresh_dir()
    deliver(spark, f"{run}/feed", [
        [(1, 10, "4.0", 500, T0)],
        [(1, 10, "1.0", 400, T0 + dt.timedelta(days=2))],  # older rating arriving later
        [(1, 10, "2.5", 600, T0 + dt.timedelta(days=3))],
    ])
    feed = rating_feed_stream(spark, f"{run}/feed")
    q = stream.start_latest_ratings(feed, f"{run}/latest", f"{run}/ckpt")
    stream.run_until_done(q)
    rows = [tuple(r) for r in stream.latest_ratings(spark, f"{run}/latest").collect()]
    assert rows == [(1, 10, 2.5, 600)]


def test_a_delivery_days_behind_is_kept_and_equal_ratings_are_one(spark):
    run = fresh_dir()
    days = [(1, 10 + k, "4.0", 100 + k, T0 + dt.timedelta(days=k)) for k in (0, 5, 6)]
    late = (2, 10, "3.5", 50, T0 + dt.timedelta(days=2))
    deliver(spark, f"{run}/feed", [[days[0]], [days[1]], [late, days[2]],
                                   [(*late[:2], " 3.5", *late[3:]), days[0]]])
    feed = rating_feed_stream(spark, f"{run}/feed")
    stream.run_until_done(stream.start_ratings_ingest(
        feed, f"{run}/clean", f"{run}/quarantine", f"{run}/ckpt"))
    clean = sorted(r["movie_id"] for r in stream.clean_ratings(spark, f"{run}/clean").collect())
    assert clean == [10, 10, 15, 16]


def test_replayed_batches_count_once(spark):
    target = f"{fresh_dir()}/edges"
    for batch_id, rows in [(0, [("a", "b", 2), ("b", "c", 1)]), (1, [("b", "c", -1)]), (0, [("a", "b", 9)])]:
        write_batch(spark.createDataFrame(rows, stream.EDGE_SCHEMA), target, batch_id)
    assert [tuple(r) for r in stream.transition_edges(spark, target).collect()] == [("a", "b", 2)]
    assert stream.word_counts(spark, f"{target}/absent").count() == 0


def test_daily_counts_leave_out_late_rows_and_open_days(spark):
    run, day = fresh_dir(), 86_400
    noon = 19_000 * day + day // 2

    def row(user, days, rating="4.0"):
        return user, 10, rating, noon + days * day, T0

    deliver(spark, f"{run}/feed", [
        [row(1, 0), row(1, 0), row(2, 0), row(3, 0, "bad"), row(1, 4)],  # one delivered twice, one invalid
        [row(4, 0), row(4, 3), row(5, 4), row(1, 9)],  # the first is late, but its day is still open
        [row(7, 0), row(6, 9), row(6, 10)],  # the first is late for a closed day
    ])
    stream.run_until_done(stream.start_daily_counts(
        rating_feed_stream(spark, f"{run}/feed"), f"{run}/daily", f"{run}/ckpt"))
    first = dt.date(1970, 1, 1) + dt.timedelta(days=19_000)
    rows = spark.read.schema("day date, movie_id bigint, ratings bigint").parquet(f"{run}/daily").collect()
    assert {((r["day"] - first).days, r["movie_id"]): r["ratings"] for r in rows} == {
        (0, 10): 3, (3, 10): 1, (4, 10): 2}
    assert len(rows) == 3


def test_latest_ratings_need_no_state_besides_their_table(spark):
    run, hour = fresh_dir(), dt.timedelta(hours=1)
    deliver(spark, f"{run}/feed", [
        [(1, 10, "4.0", 500, T0 + 2 * hour), (2, 10, "1.0", 500, T0)],
        [(1, 10, "5.0", 500, T0 + hour), (2, 10, "3.0", 500, T0)],  # the same second: later arrival, then value
    ])
    query = stream.start_latest_ratings(rating_feed_stream(spark, f"{run}/feed"), f"{run}/latest", f"{run}/ckpt")
    stream.run_until_done(query)
    rows = sorted(tuple(r) for r in stream.latest_ratings(spark, f"{run}/latest").collect())
    assert rows == [(1, 10, 4.0, 500), (2, 10, 3.0, 500)]
    assert not query.lastProgress["stateOperators"]


def test_ingest_finds_redeliveries_in_its_own_tables(spark):
    run = fresh_dir()
    nameless, dateless = (1, None, None, None, T0), (1, 10, "4.0", 100, None)
    deliver(spark, f"{run}/feed", [[nameless, dateless], [(2, 10, "4.0", 100, T0 + dt.timedelta(days=9))],
                                   [nameless, dateless, nameless]])
    query = stream.start_ratings_ingest(
        rating_feed_stream(spark, f"{run}/feed"), f"{run}/clean", f"{run}/quarantine", f"{run}/ckpt")
    stream.run_until_done(query)
    assert sorted(r["user_id"] for r in stream.clean_ratings(spark, f"{run}/clean").collect()) == [1, 2]
    assert read_batches(spark, f"{run}/quarantine", stream.REJECTED_SCHEMA).count() == 1
    assert not query.lastProgress["stateOperators"]
