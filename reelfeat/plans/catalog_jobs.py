"""Jobs over the movie catalogue: genre tags, vocabularies, multi-hot and ID one-hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.operators import catalog as ops
from reelfeat.operators.encoders import Vocabulary, multi_hot_vector, one_hot_ids
from reelfeat.session import new_run_dir
from reelfeat.sources.readers import read_movies


def genre_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (movie, raw genre piece) with the piece's position."""
    return ops.explode_genres(read_movies(spark, folder))


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw genre tags numbered by occurrences, most frequent first, with the vocabulary size."""
    return ops.genre_vocabulary(read_movies(spark, folder))


def movie_genre_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Each tagged movie's sorted distinct raw-tag indexes, piece count and vocabulary size."""
    movies = read_movies(spark, folder)
    vocab = ops.fit_raw_genre_vocabulary(movies)
    return ops.raw_genre_indexes(movies, vocab)


def genre_multi_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot raw-genre vectors; the vocabulary is saved for reuse and the vectors written."""
    movies = read_movies(spark, folder)
    run = new_run_dir(spark, "genre_multi_hot")
    ops.fit_raw_genre_vocabulary(movies).save(f"{run}/vocabulary")
    vocab = Vocabulary.load(spark, f"{run}/vocabulary")
    indexed = ops.raw_genre_indexes(movies, vocab)
    (indexed.withColumn("vector", multi_hot_vector(F.col("indexes"), vocab))
     .write.parquet(f"{run}/vectors"))
    return spark.read.parquet(f"{run}/vectors").select("movie_id", "indexes", "size")


def clean_genre_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot indexes over the clean tag vocabulary, every movie included."""
    movies = read_movies(spark, folder)
    vocab = ops.fit_clean_genre_vocabulary(movies)
    return ops.clean_genre_indexes(movies, vocab)


def movie_id_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue IDs one-hot encoded: position = ID, width = largest ID + 1."""
    movies = read_movies(spark, folder).select("movie_id").distinct()
    encoded, sizes = one_hot_ids(movies, ["movie_id"])
    return encoded.select("movie_id", F.col("movie_id").cast("int").alias("index"),
                          F.lit(sizes["movie_id"]).cast("int").alias("size"))


def movie_id_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue ID's one-hot vector as an MLlib column, ready for a model's input."""
    movies = read_movies(spark, folder).select("movie_id").where("movie_id IS NOT NULL").distinct()
    encoded, _ = one_hot_ids(movies, ["movie_id"])
    return encoded.withColumnRenamed("movie_id_vec", "vector")


def movies_ingest(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The clean catalogue table (one row per movie, clean genres, release year), written."""
    run = new_run_dir(spark, "movies_ingest")
    ops.clean_catalogue(read_movies(spark, folder, fmt)).write.parquet(f"{run}/movies")
    return spark.read.parquet(f"{run}/movies")
