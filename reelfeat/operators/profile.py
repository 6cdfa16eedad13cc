"""Column profiles: exact figures that show whether two tables hold the same values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(table: DataFrame) -> DataFrame:
    """(column, rows, nulls, distinct_values, characters) for each column of ``table``.

    ``characters`` counts the code points of string columns and is null for other types.
    Equal values are folded in the tasks first, so a frequent value is no hot spot.
    Each column is read and folded alone, in its own type, so a task holds the values of
    one column at a time.  An empty table gives zeros.
    """
    def profile(field: T.StructField) -> DataFrame:
        counts = table.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(
            F.count(F.lit(1)).alias("n"))
        characters = (F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0))
                      if isinstance(field.dataType, T.StringType) else F.lit(None).cast("long"))
        return counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"), characters.alias("characters"),
        ).select(F.lit(field.name).alias("column"), "*")

    return reduce(DataFrame.unionByName, [profile(field) for field in table.schema])
