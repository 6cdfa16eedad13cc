"""Jobs over the rating feed: cleaning, typing, statistics and rating features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.functions.ratings import is_valid_rating_row
from reelfeat.functions.vectors import scalar_to_vector
from reelfeat.operators import ratings as ops
from reelfeat.operators.catalog import clean_catalogue
from reelfeat.operators.charts import monthly_places
from reelfeat.operators.encoders import MinMax, QuantileCuts, fit_exact_cuts, fit_min_max, \
    one_hot_ids
from reelfeat.operators.joins import join_small
from reelfeat.operators.stats import item_rating_stats as stats_of
from reelfeat.plans.common import valid
from reelfeat.session import new_run_dir
from reelfeat.sources.readers import read_movies, read_ratings


def ratings_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed rows as delivered, with how many times each was delivered."""
    return ops.dedupe_feed(read_ratings(spark, folder))


def ratings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed rows that fail validation, with the first reason."""
    return ops.quarantine_ratings(read_ratings(spark, folder))


def rating_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with 32-bit IDs and numeric readings of the rating text."""
    return ops.rating_casts(read_ratings(spark, folder))


def positive_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid rows worth 3.5 or more, rating as a number."""
    liked = ops.positive_ratings(valid(spark, folder), 3.5)
    return liked.select("user_id", "movie_id", F.col("value").alias("rating"), "ts",
                        "ingested_at")


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: count, mean and sample variance of its valid ratings."""
    return stats_of(valid(spark, folder))


def rating_value_to_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's mean rating as a one-component dense vector (shown as an array)."""
    stats = stats_of(valid(spark, folder))
    return stats.select("movie_id",
                        vector_to_array(scalar_to_vector("avg_rating")).alias("vector"))


def item_count_buckets(spark: SparkSession, folder: str, num_buckets: int = 100) -> DataFrame:
    """Exact equal-frequency buckets of per-movie rating counts."""
    stats = stats_of(valid(spark, folder)).select("movie_id", "rating_count").cache()
    cuts = fit_exact_cuts(stats, "rating_count", num_buckets)
    return stats.select("movie_id", "rating_count",
                        cuts.bucket(F.col("rating_count")).alias("bucket"),
                        F.lit(cuts.n_buckets).cast("int").alias("n_buckets"))


def item_avg_min_max_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's mean rating scaled to 0..1 between the smallest and largest mean."""
    stats = stats_of(valid(spark, folder)).select("movie_id", "avg_rating").cache()
    mm = fit_min_max(stats, "avg_rating")
    return stats.select("movie_id", "avg_rating", mm.scale(F.col("avg_rating")).alias("scaled"))


def numeric_feature_pipeline(num_buckets: int = 100, relative_error: float = 0.001) -> Pipeline:
    """Quantile bucket of the rating count and min-max scaling of the mean, as MLlib stages."""
    return Pipeline(stages=[
        QuantileDiscretizer(inputCol="rating_count", outputCol="count_bucket",
                            numBuckets=num_buckets, relativeError=relative_error),
        MinMaxScaler(inputCol="avg_vec", outputCol="scaled_vec"),
    ])


def item_numeric_features(stats: DataFrame, num_buckets: int = 100):
    """Fit the feature stages on per-movie statistics; returns (model, feature table)."""
    stats = stats.withColumn("avg_vec", scalar_to_vector("avg_rating"))
    model = numeric_feature_pipeline(num_buckets).fit(stats)
    out = model.transform(stats).select(
        "movie_id", "rating_count", "avg_rating", "var_rating", "count_bucket",
        vector_to_array("scaled_vec")[0].alias("scaled_avg"))
    return model, out


def item_numeric_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie count, mean, variance, count bucket and scaled mean; the fitted
    stages are saved for reuse and the table is written.

    The statistics are written first: the fits and the result then read a row
    per movie instead of cleaning the feed again.
    """
    run = new_run_dir(spark, "item_numeric_features")
    stats_of(valid(spark, folder)).write.parquet(f"{run}/statistics")
    model, table = item_numeric_features(spark.read.parquet(f"{run}/statistics"))
    model.save(f"{run}/model")
    table.write.parquet(f"{run}/features")
    return spark.read.parquet(f"{run}/features")


def fit_item_features(valid_rows: DataFrame, num_buckets: int = 100):
    """Fit exact count cuts and the mean's min-max on ``valid_rows``."""
    stats = stats_of(valid_rows).cache()
    if stats.limit(1).count() == 0:
        raise ValueError("no rows to fit item features on")
    return fit_exact_cuts(stats, "rating_count", num_buckets), fit_min_max(stats, "avg_rating")


def apply_item_features(valid_rows: DataFrame, cuts, scaler) -> DataFrame:
    stats = stats_of(valid_rows)
    return stats.select("movie_id", "rating_count", "avg_rating",
                        cuts.bucket(F.col("rating_count")).alias("bucket"),
                        scaler.scale(F.col("avg_rating")).alias("scaled"))


def item_features_fit_apply(spark: SparkSession, folder: str,
                            cutoff: int = 1704067200) -> DataFrame:
    """Fit cuts and scaling on ratings before ``cutoff``, save them, and apply the
    saved fit unchanged to statistics over all ratings."""
    rows = valid(spark, folder).cache()
    cuts, scaler = fit_item_features(rows.where(F.col("ts") < F.lit(cutoff)))
    run = new_run_dir(spark, "item_features_fit")
    spark.createDataFrame([(cuts.to_json(), scaler.to_json())], "cuts string, scaler string") \
        .coalesce(1).write.json(f"{run}/fit")
    saved = spark.read.json(f"{run}/fit").first()
    return apply_item_features(rows, QuantileCuts.from_json(saved["cuts"]),
                               MinMax.from_json(saved["scaler"]))


def item_features_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Rating statistics, exact count bucket, scaled mean and clean genres per movie."""
    stats = stats_of(valid(spark, folder)).cache()
    cuts = fit_exact_cuts(stats, "rating_count", 100)
    mm = fit_min_max(stats, "avg_rating")
    feats = stats.select("movie_id", "rating_count", "avg_rating", "var_rating",
                         cuts.bucket(F.col("rating_count")).alias("count_bucket"),
                         mm.scale(F.col("avg_rating")).alias("scaled_avg"))
    catalogue = clean_catalogue(read_movies(spark, folder)).select("movie_id", "title", "genres")
    joined = join_small(feats, catalogue, on="movie_id", how="left")
    return joined.select("movie_id", "title", "genres", "rating_count", "avg_rating",
                         "var_rating", "count_bucket", "scaled_avg")


def rating_id_one_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot user and movie IDs of valid rows: position = ID, width = largest ID + 1."""
    rows = valid(spark, folder).select("user_id", "movie_id", "ts")
    repeated = read_ratings(spark, folder).where(is_valid_rating_row())  # the same IDs, unshuffled
    encoded, sizes = one_hot_ids(rows, ["user_id", "movie_id"], ids=repeated)
    return encoded.select(
        "user_id", "movie_id", "ts",
        F.col("user_id").cast("int").alias("user_index"),
        F.lit(sizes["user_id"]).cast("int").alias("user_size"),
        F.col("movie_id").cast("int").alias("movie_index"),
        F.lit(sizes["movie_id"]).cast("int").alias("movie_size"))


def latest_ratings_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the feed into a keyed table of each user's current rating of each movie.

    Without a ``target`` folder a new table is made.
    """
    target = target or new_run_dir(spark, "latest_ratings")
    return ops.upsert_latest(spark, target, valid(spark, folder))


def monthly_charts_job(spark: SparkSession, folder: str, k: int = 10,
                       target: str | None = None) -> DataFrame:
    """The ``k`` most-rated movies of every month with their place in the month before."""
    titles = read_movies(spark, folder).select("movie_id", "title").dropDuplicates(["movie_id"])
    top = monthly_places(valid(spark, folder)).where(F.col("rank") <= k)
    out = target or new_run_dir(spark, "monthly_charts")
    (top.join(titles, "movie_id", "left")
     .select("month", "rank", "movie_id", "title", "rating_count", "previous_rank").write.parquet(out))
    return spark.read.parquet(out)


def ratings_ingest(spark: SparkSession, folder: str, fmt: str = "parquet",
                   target: str | None = None) -> DataFrame:
    """Read the feed with a declared schema, write clean and quarantined rows and a report.

    ``fmt`` is the feed's file format; the tables ``ratings``, ``quarantine``
    and ``report`` go below ``target``, by default a new folder.
    """
    run = target or new_run_dir(spark, "ratings_ingest")
    ops.checked_feed(read_ratings(spark, folder, fmt)).write.parquet(f"{run}/checked")
    checked = spark.read.parquet(f"{run}/checked")
    (checked.where("reason IS NULL")
     .select("user_id", "movie_id", F.col("value").alias("rating"), "ts", "ingested_at")
     .write.parquet(f"{run}/ratings"))
    (checked.where("reason IS NOT NULL").select(*ops.FEED_COLUMNS, "reason")
     .write.parquet(f"{run}/quarantine"))
    ops.feed_report(checked).coalesce(1).write.json(f"{run}/report")
    return spark.read.parquet(f"{run}/ratings")
