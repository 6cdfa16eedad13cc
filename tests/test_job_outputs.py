"""What the writing and model jobs leave behind, and inputs in other file formats."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F
from reelfeat.plans import catalog_jobs, embedding_jobs, ratings_jobs, survey_jobs, \
    text_jobs
from reelfeat.sources import schemas

T0 = dt.datetime(2020, 1, 1, 0, 0, 0, 123456)
# Made up for the test: two spellings of one rating, a re-delivery, and a row of each kind of fault.
FEED = [(1, 10, " 3.5", 100, T0), (1, 10, "3.5", 100, T0), (2, 10, "4", 200, T0), (2, 10, "4", 200, T0),
        (3, None, "4.0", 300, T0), (4, 10, "4,5", 400, T0), (5, 10, None, 500, T0)]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_ingest_reads_every_format_and_reports_what_it_wrote(spark, scratch, fmt):
    folder, target = f"{scratch}/feed-{fmt}", f"{scratch}/ingest-{fmt}"
    rows = spark.createDataFrame(FEED, schemas.RATINGS)
    if fmt == "csv":
        rows = rows.select(*[F.col(c).cast("string") for c in rows.columns])
    writer = rows.write.option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if fmt == "csv":
        writer = writer.options(header=True, ignoreLeadingWhiteSpace=False)
    writer.format(fmt).save(f"{folder}/ratings.{fmt}")
    clean = ratings_jobs.ratings_ingest(spark, folder, fmt, target)
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 10, 3.5, 100, T0), (2, 10, 4.0, 200, T0)]
    rejected = spark.read.parquet(f"{target}/quarantine").collect()
    assert {r["user_id"]: (r["rating"], r["reason"]) for r in rejected} == {
        3: ("4.0", "no_movie"), 4: ("4,5", "bad_rating"), 5: (None, "no_rating")}
    report = spark.read.json(f"{target}/report").first()
    assert report.asDict() == {"read": 7, "distinct_rows": 5, "kept": 2, "rejected": 3, "repeated": 2}


def test_unknown_format_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        ratings_jobs.ratings_ingest(spark, scratch, "xml")


def test_words_of_text_files(spark, scratch):
    spark.createDataFrame([("a,b a",), ("",)], "line string").write.text(f"{scratch}/lines")
    counts = text_jobs.word_count_files(spark, f"{scratch}/lines", f"{scratch}/counts")
    assert {r["word"]: r["count"] for r in counts.collect()} == {"a": 2, "b": 1, "": 1}


def test_split_report_counts_the_assignment(spark, sf001, scratch):
    split = survey_jobs.survey_train_test_split(spark, sf001, f"{scratch}/split")
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert {r["split"]: r["count"] for r in spark.read.json(f"{scratch}/split/report").collect()} == sizes
    n = sum(sizes.values())
    assert abs(sizes["train"] / n - 0.6) <= 4 * math.sqrt(0.24 / n)
    assert split.select("response_id").distinct().count() == n


def test_numeric_features(spark, sf001):
    rows = ratings_jobs.item_numeric_features_job(spark, sf001).collect()
    stats = {r["movie_id"]: r for r in ratings_jobs.item_rating_stats(spark, sf001).collect()}
    assert len(rows) == len(stats)
    low, high = (f(r["avg_rating"] for r in stats.values()) for f in (min, max))
    counts = sorted(r["rating_count"] for r in rows)
    for r in rows:
        assert r["rating_count"] == stats[r["movie_id"]]["rating_count"]
        assert r["scaled_avg"] == pytest.approx((r["avg_rating"] - low) / (high - low))
    buckets = {}
    for r in rows:
        buckets.setdefault(r["count_bucket"], []).append(r["rating_count"])
    cuts = [min(found) for bucket, found in buckets.items() if bucket > 0]
    # A cut's rank may be off by a thousandth of the rows.
    near = 0.001 * len(counts) + 1
    ranks = [(bisect_left(counts, cut) + 1 - near, bisect_right(counts, cut) + near) for cut in cuts]
    asked = [i * len(counts) / 100 for i in range(1, 100)]
    assert all(any(low <= rank <= high for rank in asked) for low, high in ranks)
    assert all(any(low <= rank <= high for low, high in ranks) for rank in asked)


def test_one_hot_vectors_point_at_the_id(spark, odd):
    vectors = catalog_jobs.movie_id_vectors(spark, odd)
    assert vectors.schema["vector"].dataType == VectorUDT()
    rows = vectors.collect()
    width = max(r["movie_id"] for r in rows) + 1
    assert all((r["vector"].size, list(r["vector"].indices), list(r["vector"].values))
               == (width, [r["movie_id"]], [1.0]) for r in rows)


def test_vectors_as_text(spark, scratch):
    rows = [(1, [1.5, float("nan"), float("-inf")]), (2, []), (3, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("label", F.lit(1)) \
        .write.parquet(f"{scratch}/text-vectors/embeddings.parquet")
    got = {r["vec_id"]: (r["text"], r["n"])
           for r in embedding_jobs.vector_to_text(spark, f"{scratch}/text-vectors").collect()}
    assert got == {1: ("1.5,NaN,-Infinity", 3), 2: ("", 0), 3: (None, None)}


def test_item2vec_job_covers_its_vocabulary(spark, sf0001):
    vocabulary = {r["movie_id"] for r in embedding_jobs.item2vec_vocabulary(spark, sf0001).collect()}
    rows = embedding_jobs.item2vec_embeddings_job(spark, sf0001).collect()
    assert {r["movie_id"] for r in rows} == vocabulary and all(len(r["vector"]) == 10 for r in rows)


def test_deepwalk_job_embeds_the_walked_movies(spark, sf0001, scratch):
    rows = embedding_jobs.deepwalk_embeddings_job(spark, sf0001, state_dir=f"{scratch}/deepwalk").collect()
    walks = embedding_jobs.walk_corpus(spark, sf0001, f"{scratch}/deepwalk")  # finished: read again
    seen = walks.select(F.explode("path").alias("node")).groupBy("node").count().where("count >= 5")
    assert {r["movie_id"] for r in rows} == {r["node"] for r in seen.collect()}
    assert all(len(r["vector"]) == 10 for r in rows)


def test_ratings_of_very_large_ids_are_one_hot_encoded(spark, scratch):
    folder, widest = f"{scratch}/wide-ratings", 2 ** 31 - 2
    spark.createDataFrame([(widest, 10, "4.0", 100, T0), (5, widest, "3.0", 200, T0)],
                          schemas.RATINGS).write.parquet(f"{folder}/ratings.parquet")
    assert sorted(tuple(r) for r in ratings_jobs.rating_id_one_hot_job(spark, folder).collect()) == [
        (5, widest, 200, 5, widest + 1, widest, widest + 1), (widest, 10, 100, widest, widest + 1, 10, widest + 1)]


def test_vectors_of_very_large_movie_ids(spark, scratch):
    folder, widest = f"{scratch}/wide-movies", 2 ** 31 - 2
    spark.createDataFrame([(widest, "a", None), (7, "b", None)], schemas.MOVIES).write.parquet(
        f"{folder}/movies.parquet")
    found = {r["movie_id"]: r["vector"] for r in catalog_jobs.movie_id_vectors(spark, folder).collect()}
    assert {i: (v.size, list(v.indices), list(v.values)) for i, v in found.items()} == {
        i: (widest + 1, [i], [1.0]) for i in (7, widest)}
