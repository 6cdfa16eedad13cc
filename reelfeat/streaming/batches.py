"""What streaming micro-batches changed, as plain Parquet: one folder for each batch.

``foreachBatch`` may run a batch again after a restart.  A batch's folder is
written once (see :mod:`reelfeat.sources.durable`), so its rows count once.  Readers
put the batches together with one aggregate: the newest row of each key, or the
sum of all changes to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.sources import durable


def _folder(target: str, batch_id: int) -> str:
    return f"{target}/batch={batch_id:012d}"


def has_batch(spark: SparkSession, target: str, batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` is completely written."""
    return durable.complete_attempt(spark, _folder(target, batch_id)) is not None


def write_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write the rows of micro-batch ``batch_id``, unless they are there already."""
    durable.write_once(rows.sparkSession, _folder(target, batch_id),
                       lambda: rows.withColumn("_batch", F.lit(batch_id).cast("long")))


def changes_to(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch below ``target``."""
    return lambda batch, batch_id: write_batch(batch, target, batch_id)


def read_batches(spark: SparkSession, target: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all complete batches (older than ``before``), with their number in ``_batch``."""
    numbers = [int(name.removeprefix("batch=")) for name in durable.children(spark, target)
               if name.startswith("batch=")]
    found = [durable.complete_attempt(spark, _folder(target, n)) for n in sorted(numbers)
             if before is None or n < before]
    paths = [path for path in found if path]
    schema = f"{schema}, _batch bigint"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row that the latest batch has for each key."""
    columns = [c for c in changes.columns if c != "_batch"]
    row = F.max_by(F.struct(*columns), "_batch").alias("row")
    return changes.groupBy(*keys).agg(row).select("row.*")


def summed(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The sum of all changes to each key; keys whose changes cancel out are gone."""
    return changes.groupBy(*keys).agg(F.sum(value).alias(value)).where(F.col(value) != 0)
