"""Shared inputs of the end-to-end jobs: each takes the folder holding the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfeat.operators.ratings import valid_ratings
from reelfeat.operators.sequences import liked_events
from reelfeat.sources.readers import read_ratings


def valid(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid rows of the rating feed with the numeric rating in ``value``."""
    return valid_ratings(read_ratings(spark, folder))


def liked(spark: SparkSession, folder: str, min_rating: float = 3.5) -> DataFrame:
    """(user_id, ts, movie_id) of liked rows."""
    return liked_events(valid(spark, folder), min_rating)


def written(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` stored as Parquet and read from there."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
