"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may have before we stop broadcasting it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               small_rows: int | None = None,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    With ``small_rows`` known (a bound or a count the caller already has), the
    small side is broadcast only when it is at most ``max_broadcast_rows``.
    Without it, no hint is given and adaptive execution decides from the
    side's measured size at run time (``spark.sql.adaptive.autoBroadcastJoinThreshold``),
    falling back to a shuffle join whose skewed partitions it splits.  Either
    way a side that grows with the data is never broadcast unchecked, and no
    extra job is run just to size it.
    """
    if small_rows is not None and small_rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
