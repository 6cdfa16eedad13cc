"""How generous users are and how well liked movies are, told apart by a ridge regression.

A rating is modelled as the mean plus an effect of its user and one of its movie.  The
effects that minimise the squared errors plus the squared effects solve one sparse linear
system, with a row for each user and movie.  Conjugate gradients solve it with a join and
an aggregate in each step; only a few sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDS = ["kind", "id"]


def _both_ends(links: DataFrame, for_user: Column, for_movie: Column) -> DataFrame:
    """(kind, id, n, part): every link once for its user and once for its movie."""
    return links.select(F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", for_user.alias("part")),
        F.struct(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n", for_movie.alias("part")),
    )).alias("end")).select("end.*")


def rating_effects(ratings: DataFrame, settle: Callable[[DataFrame, str], DataFrame],
                   tolerance: float = 1e-7, steps: int = 200) -> DataFrame:
    """(kind, id, rating_count, adjusted) for every user and movie; adjusted is mean plus effect.

    ``ratings`` has user_id, movie_id (neither null) and value.  ``settle`` writes a table under a
    name and reads it back, which cuts the lineage of each step.  The search ends when the error left
    is ``tolerance`` of the first one, or raises after ``steps``.
    """
    links = settle(ratings.groupBy("user_id", "movie_id").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")), "links")
    mean = links.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    above = F.col("total") - F.col("n") * F.lit(mean)
    weight = F.col("rating_count") + 1
    state = _both_ends(links, above, above).groupBy(ENDS).agg(
        F.sum("n").alias("rating_count"), F.sum("part").alias("left")).select(
        *ENDS, "rating_count", F.lit(0.0).alias("effect"), "left", (F.col("left") / weight).alias("move"))
    state, first = settle(state, "step-0"), None
    for step in range(1, steps + 1):
        users = state.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("move").alias("user_move"))
        movies = state.where("kind = 'movie'").select(F.col("id").alias("movie_id"), F.col("move").alias("movie_move"))
        met = links.join(users, "user_id").join(movies, "movie_id")
        pulls = _both_ends(met, F.col("n") * F.col("movie_move"), F.col("n") * F.col("user_move")).groupBy(
            ENDS).agg(F.sum("part").alias("pull"))
        state = settle(state.join(pulls, ENDS).withColumn("pull", F.col("pull") + weight * F.col("move")),
                       f"step-{step}")
        error, along, cross, pulled = state.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in (
            F.col("left") ** 2 / weight, F.col("move") * F.col("pull"),
            F.col("left") * F.col("pull") / weight, F.col("pull") ** 2 / weight)]).first()
        first = error if first is None else first
        if error <= tolerance ** 2 * first:
            return state.select(*ENDS, "rating_count", (F.col("effect") + F.lit(mean)).alias("adjusted"))
        length = error / along
        remaining = max(0.0, error - 2 * length * cross + length ** 2 * pulled)
        left = F.col("left") - F.lit(length) * F.col("pull")
        state = state.select(*ENDS, "rating_count", (F.col("effect") + F.lit(length) * F.col("move")).alias("effect"),
                             left.alias("left"),
                             (left / weight + F.lit(remaining / error) * F.col("move")).alias("move"))
    raise RuntimeError(f"the effects have not settled after {steps} steps")
