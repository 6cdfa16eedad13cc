"""Import of source files (CSV, JSON lines, plain text) into tables, with a check that nothing was lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.operators.profile import column_profile
from reelfeat.session import new_run_dir
from reelfeat.sources.readers import read_movies, read_ratings, read_survey, scan_text


def import_source_files(spark: SparkSession, folder: str, target: str) -> dict[str, DataFrame]:
    """Write the files below ``folder`` as Parquet tables below ``target`` and return these by name.

    Reads ``ratings.csv`` and ``movies.csv`` (with a header), ``survey_responses.json`` (one
    record a line) and ``text_lines`` (plain text files).  Values stay as delivered: in CSV an
    empty field is null and ``""`` is the empty text.  Lines of text end at a newline only.
    """
    files = {"ratings": read_ratings(spark, folder, "csv"),
             "movies": read_movies(spark, folder, "csv"),
             "survey_responses": read_survey(spark, folder, "json"),
             "text_lines": scan_text(spark, f"{folder.rstrip('/')}/text_lines", line_sep="\n")}
    for name, rows in files.items():
        rows.write.parquet(f"{target}/{name}.parquet")
    return {name: spark.read.parquet(f"{target}/{name}.parquet") for name in files}


def source_files_import(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Import the source files and profile every column of the written tables.

    Comparing the figures with the sender's own shows whether a value was lost or changed.
    """
    tables = import_source_files(spark, folder, target or new_run_dir(spark, "source_files_import"))
    profiles = [column_profile(table).withColumn("source", F.lit(name)) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, profiles).select(
        "source", "column", "rows", "nulls", "distinct_values", "characters")
