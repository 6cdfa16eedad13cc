"""Charts: the most-rated movies of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def monthly_places(ratings: DataFrame) -> DataFrame:
    """(month, movie_id, rating_count, rank, previous_rank) for each movie rated in a month.

    Months are calendar months of ``ts`` in UTC.  ``previous_rank`` is the place in the month just
    before, null if the movie was not rated then.  Ties go to the smaller movie.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / DAY).cast("int"))
    counts = ratings.groupBy(F.trunc(day, "month").alias("month"), "movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"))
    placed = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("rating_count"), "movie_id")))
    earlier = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return placed.withColumn("previous_rank", F.when(follows, F.lag("rank").over(earlier)))
