"""Readers for the raw inputs: Parquet tables, CSV, JSON lines and plain text.

Every reader takes the path as an argument and applies a declared schema, so
no job pays for schema inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelfeat.sources import schemas


def scan_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row ``(line)`` per line of a text file or folder of files.

    Lines end at any line break unless ``line_sep`` names the only one.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return reader.text(path).withColumnRenamed("value", "line")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """CSV with a header.  Without a schema every column stays a string.

    Reader options pass through, e.g. ``escape='"'`` to unescape doubled quotes.
    """
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; a declared schema avoids the inference pass over the data."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """The table ``<name>.<fmt>`` below ``folder`` (parquet, json or csv) in its declared types.

    CSV columns are read as text and converted afterwards, so that a value which
    does not convert becomes null and the rest of its row stays.  An empty field is
    null and a quoted empty field is the empty text.
    """
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        # The parser gives empty fields the null value, which must differ from the empty text.
        rows = scan_csv(spark, path, schemas.as_text(schema), escape='"', enforceSchema="false",
                        nullValue="\0")
        return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
    scans = {"parquet": scan_parquet, "json": scan_json}
    if fmt not in scans:
        raise ValueError(f"format must be parquet, json or csv, not {fmt!r}")
    return scans[fmt](spark, path, schema)


def read_ratings(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, folder, "ratings", schemas.RATINGS, fmt)


def read_movies(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, folder, "movies", schemas.MOVIES, fmt)


def read_survey(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, folder, "survey_responses", schemas.SURVEY, fmt)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, "text_lines"), schemas.TEXT_LINES)


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, "embeddings"), schemas.EMBEDDINGS)
