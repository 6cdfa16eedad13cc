"""What was known before a moment: running totals of a key's earlier rows.

Running totals go over the rows of one span of time and over the spans of a key,
so that no window holds more than a span, however many rows a key has.  Rows stay
where their span is, so each key costs one shuffle of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Seconds of a span: few keys have many rows in one, and most have far fewer spans than rows.
SPAN = 30 * DAY


def with_history(rows: DataFrame, keys: dict[str, str], ts: str = "ts",
                 value: str = "value") -> DataFrame:
    """Add ``<name>_count`` and ``<name>_avg`` of earlier rows for each ``{column: name}``.

    Rows of the same moment never see each other.  The mean over no rows is null.
    Rows without a key or moment are left out.
    """
    def earlier(column: F.Column, window) -> F.Column:
        return F.coalesce(column.over(window), F.lit(0))

    rows = rows.withColumn("_span", F.floor(F.col(ts) / SPAN))
    found = rows
    for key, name in keys.items():
        spans = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        before = rows.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")).select(
            key, "_span", earlier(F.sum("n"), spans).alias("_n"), earlier(F.sum("s"), spans).alias("_s"))
        within = Window.partitionBy(key, "_span").orderBy(ts).rangeBetween(Window.unboundedPreceding, -1)
        count, total = F.col("_count") + F.col("_n"), F.col("_total") + F.col("_s")
        found = (found.withColumns({"_count": earlier(F.count(F.lit(1)), within),
                                    "_total": earlier(F.sum(value), within)})
                 .join(before, [key, "_span"])
                 .withColumns({f"{name}_count": count, f"{name}_avg": F.when(count > 0, total / count)})
                 .drop("_count", "_total", "_n", "_s"))
    return found.drop("_span")
