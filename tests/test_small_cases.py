"""Small hand-computed cases for the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelfeat.plans import embedding_jobs
from reelfeat.functions.ratings import rejection_reason
from reelfeat.operators import  ratings, sequences, stats, words
from reelfeat.sources import schemas

T0 = dt.datetime(2020, 1, 1)

# Invented ratings: user 2 has a tie on ts (resolved by movie id); user 5 likes nothing.
RATING_ROWS = [
    (1, 10, "4.0", 999999999), (1, 20, "3.5", 1000000000), (1, 30, "5.0", 1000000001),
    (1, 40, "3.0", 1000000002), (2, 10, "5.0", 1100000000), (2, 30, "4.5", 1100000001),
    (2, 20, "4.0", 1100000001), (3, 10, "4.0", 1200000000), (3, 30, "4.0", 1200000001),
    (4, 20, "4.5", 1300000000), (5, 10, "1.0", 1400000000),
]


@pytest.fixture()
def feed(spark):
    rows = [(u, m, r, t, T0) for u, m, r, t in RATING_ROWS]
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_item_stats(feed):
    out = {r["movie_id"]: r for r in stats.item_rating_stats(ratings.valid_ratings(feed)).collect()}
    assert out[10]["rating_count"] == 4 and out[10]["avg_rating"] == pytest.approx(3.5)
    assert out[10]["var_rating"] == pytest.approx(3.0)
    assert out[20]["var_rating"] == pytest.approx(0.25)
    assert out[40]["var_rating"] is None


def test_hot_user_split_matches_single_run(spark):
    # Invented heavy user: 500 events at a few distinct times, many ties and repeats.
    rows = [(7, 100 + (i * 37) % 11, "4.0", 1_600_000_000 + (i % 13) * 86400, T0 + dt.timedelta(seconds=i))
            for i in range(500)]
    feed = spark.createDataFrame(rows, schemas.RATINGS)
    liked = sequences.liked_events(ratings.valid_ratings(feed))
    whole = sequences.adjacent_pairs(liked).orderBy("pos").collect()
    split = sequences.adjacent_pairs(liked, chunk_rows=17).orderBy("pos").collect()
    assert [tuple(r) for r in whole] == [tuple(r) for r in split]
    assert len(whole) == 499
    seq_whole = sequences.user_sequences(liked).first()["sequence"]
    seq_split = sequences.user_sequences(liked, chunk_rows=17).first()["sequence"]
    assert seq_whole == seq_split and len(seq_split) == 500


def test_hot_user_burst_spreads_over_runs(spark):
    # Invented heavy user: 400 events within one day and 100 spread over a year.
    burst = [(7, 100 + i % 9, "4.0", 1_600_000_000 + i * 200, T0) for i in range(400)]
    spread = [(7, 200 + i % 7, "4.5", 1_600_000_000 + i * 315_000, T0) for i in range(100)]
    feed = spark.createDataFrame(burst + spread, schemas.RATINGS)
    liked = sequences.liked_events(ratings.valid_ratings(feed))
    sizes = [r["count"] for r in sequences._runs(liked, "user_id", "ts", "movie_id", 50)
             .groupBy("run").count().collect()]
    assert sum(sizes) == 500 and len(sizes) >= 8 and max(sizes) <= 100
    assert (sequences.user_sequences(liked, chunk_rows=50).first()["sequence"]
            == sequences.user_sequences(liked).first()["sequence"])
    whole = [tuple(r) for r in sequences.adjacent_pairs(liked).orderBy("pos").collect()]
    split = [tuple(r) for r in sequences.adjacent_pairs(liked, chunk_rows=50).orderBy("pos").collect()]
    assert whole == split and len(whole) == 499


def test_validation_reasons(spark):
    # Invented feed rows covering each rejection reason and the accepted spellings.
    cases = [(None, "4.0", 1, "no_movie"), (5, "4.0", None, "no_time"), (5, None, 1, "no_rating"),
             (5, "4,5", 1, "bad_rating"), (5, "4.5e0", 1, "bad_rating"), (5, "-1", 1, "bad_rating"),
             (5, "", 1, "bad_rating"), (5, "NaN", 1, "bad_rating"), (5, "5.5", 1, "out_of_range"),
             (5, "0", 1, "out_of_range"), (5, "3.25", 1, "out_of_range"), (5, " 3.5", 1, None),
             (5, "3.50 ", 1, None), (5, "4", 1, None), (5, "3.5\n", 1, "bad_rating")]
    rows = [(i, m, r, t, T0) for i, (m, r, t, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, schemas.RATINGS)
    got = {r["user_id"]: r["reason"]
           for r in df.withColumn("reason", rejection_reason()).collect()}
    assert got == {i: c[3] for i, c in enumerate(cases)}
    values = {r["user_id"]: r["value"] for r in ratings.valid_ratings(df).collect()}
    assert values == {11: 3.5, 12: 3.5, 13: 4.0}


def test_rating_casts_lenient(spark):
    rows = [(1, 3_000_000_000, "4.5e0", 1, T0), (2, 5, " 4 ", 1, T0), (3, 5, "NaN", 1, T0),
            (4, 5, "five", 1, T0), (5, 5, "4.0", 1, T0), (6, 5, None, 1, T0)]
    out = {r["user_id"]: r for r in ratings.rating_casts(
        spark.createDataFrame(rows, schemas.RATINGS)).collect()}
    assert out[1]["movie_int"] is None and out[1]["rating_value"] == 4.5
    assert out[2]["rating_int"] == 4 and out[2]["rating_value"] == 4.0
    assert out[3]["rating_value"] != out[3]["rating_value"]
    assert out[4]["rating_value"] is None and out[5]["rating_int"] is None
    assert out[6]["rating_value"] is None


def test_word_split_rule(spark):
    lines = spark.createDataFrame([("a,b|c a",), ("a, b,,",), ("",), (",,",), (",A",),
                                   ("x\ty",), ("q |\r",)], "line string")
    counts = {r["word"]: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"a": 3, "b": 2, "c": 1, "A": 1, "": 4, "x\ty": 1, "q": 1, "\r": 1}
    assert words.tokenize(lines.where(F.col("line") == ",,")).count() == 0


def test_latest_merge_is_order_free(spark):
    rows = [(1, 10, "3.0", 100, T0), (1, 10, "4.0", 200, T0), (1, 10, "2.0", 200, T0 + dt.timedelta(1)),
            (1, 10, "5.0", 50, T0)]
    v = ratings.valid_ratings(spark.createDataFrame(rows, schemas.RATINGS))
    a, b = v.where("ts >= 150"), v.where("ts < 150")
    s1 = ratings.latest_from_state(ratings.merge_latest(ratings.merge_latest(None, a), b)).collect()
    s2 = ratings.latest_from_state(ratings.merge_latest(
        ratings.merge_latest(ratings.merge_latest(None, b), a), a)).collect()
    assert [tuple(r) for r in s1] == [tuple(r) for r in s2] == [(1, 10, 2.0, 200, 50, 4)]


def test_upsert_writes_the_batch_only(spark, scratch):
    target = f"{scratch}/latest-table"
    first = [(u, 10, "3.0", 100, T0) for u in range(50)]
    later = [(7, 10, "4.5", 200, T0), (99, 10, "1.0", 300, T0)]
    for batch in (first, later, later):  # the last one is delivered twice
        table = ratings.upsert_latest(spark, target, ratings.valid_ratings(
            spark.createDataFrame(batch, schemas.RATINGS)))
    found = {r["user_id"]: tuple(r)[2:] for r in table.collect()}
    assert table.count() == 51 and found[3] == (3.0, 100, 100, 1)
    assert found[7] == (4.5, 200, 100, 2) and found[99] == (1.0, 300, 300, 1)
    assert spark.read.parquet(f"{target}/v=000002/*").count() == 2


def test_vectors_keep_empty_texts_in_csv(spark, scratch):
    rows = spark.createDataFrame([(1, [1.5, 2.0]), (2, [])], "vec_id long, embedding array<float>")
    folder = f"{scratch}/csv-tables"
    rows.withColumn("label", F.lit(1)).write.parquet(f"{folder}/embeddings.parquet")
    found = {r["vec_id"]: r["text"] for r in embedding_jobs.embedding_csv_export(spark, folder).collect()}
    assert found == {1: "1.5,2.0", 2: ""}
