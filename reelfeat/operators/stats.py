"""Per-item rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_rating_stats(valid: DataFrame, item: str = "movie_id",
                      value: str = "value") -> DataFrame:
    """Row count, mean and sample variance of ``value`` per item.

    The variance divides by n - 1 and is null for a single row.  The aggregate
    is partial-then-final, so a hot item is folded to one row per map task
    before the shuffle.
    """
    return valid.groupBy(item).agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg(value).alias("avg_rating"),
        F.var_samp(value).alias("var_rating"))
