"""Streaming sources for the rating feed and text lines (folders of Parquet files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfeat.sources import schemas


def rating_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The feed as a stream; files are taken oldest first, ``max_files_per_trigger`` per batch."""
    return (spark.readStream.schema(schemas.RATINGS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path))


def text_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.TEXT_LINES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path))
