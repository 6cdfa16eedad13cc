"""Jobs over liked-movie sequences: sequences, pairs, the transition graph and walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.operators import graph as g
from reelfeat.operators import sequences as seq
from reelfeat.operators import walks as w
from reelfeat.plans.common import liked
from reelfeat.session import new_run_dir

DEFAULT_SEED = 42


def liked_events(spark: SparkSession, folder: str) -> DataFrame:
    """The narrow (user_id, ts, movie_id) liked-event table, cached because the
    sequence operators read it in several branches (hot-user sizing, runs,
    stitching).  Runs are a pure function of each row, so recomputing an
    evicted or lost block gives identical rows."""
    return liked(spark, folder).cache()


def user_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's liked movies in (ts, movie_id) order, as decimal strings."""
    return seq.user_sequences(liked_events(spark, folder))


def user_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Each sequence as a space-joined sentence and the sentence split back into tokens."""
    s = seq.user_sequences(liked_events(spark, folder))
    return (s.select("user_id", seq.sequence_to_text("sequence").alias("sentence"))
            .withColumn("tokens", seq.text_to_sequence("sentence")))


def adjacent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, pos, src, dst) of every consecutive pair of every liked sequence."""
    return seq.adjacent_pairs(liked_events(spark, folder))


def transition_graph(spark: SparkSession, folder: str) -> DataFrame:
    """(src, dst, weight) edges of the liked-movie transition graph."""
    return g.edge_weights(seq.transition_pairs(liked_events(spark, folder)))


def item_transition_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with weight, source out-weight and transition probability."""
    return g.transition_edges(transition_graph(spark, folder).cache())


def item_start_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's share of all transition weight (the walk start distribution)."""
    return g.start_distribution(transition_graph(spark, folder).cache())


def graph_dead_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes reached by an edge that have no outgoing edge."""
    return g.dead_ends(transition_graph(spark, folder))


def random_walk_starts(spark: SparkSession, folder: str, n: int = 20000,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` start movies drawn with replacement by share of transition weight."""
    edges = transition_graph(spark, folder).cache()
    return w.sample_start_nodes(w.start_blocks(edges), spark, n, seed)


def random_walk_step(spark: SparkSession, folder: str, copies: int = 10,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten walkers on every movie of any sequence, each moved one weighted step."""
    events = liked_events(spark, folder)
    edges = g.edge_weights(seq.transition_pairs(events)).cache()
    nodes = events.select(F.col("movie_id").cast("string").alias("node")).distinct()
    walkers = (nodes.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
               .withColumn("walk_id", F.xxhash64("node", "copy")))
    blocks = w.edge_blocks(edges).cache()
    moved = w.sample_next_nodes(walkers, blocks, 1, seed)
    return moved.join(walkers, ["walk_id", "node"]).select("node", "copy", "next")


def random_walk_step_many(spark: SparkSession, folder: str, steps: int = 9, copies: int = 10,
                          seed: int = DEFAULT_SEED, state_dir: str | None = None) -> DataFrame:
    """``copies`` walkers on every movie of any sequence and where each stands after every step.

    A walker without a way on stays.  The steps are kept below ``state_dir``, from which a
    stopped run resumes.
    """
    events = liked_events(spark, folder)
    nodes = events.select(F.col("movie_id").cast("string").alias("node")).distinct()
    return w.walk_positions(g.edge_weights(seq.transition_pairs(events)), nodes,
                            state_dir or new_run_dir(spark, "walk_positions"), steps, copies, seed)


def random_walks(spark: SparkSession, folder: str, n: int = 20000, length: int = 10,
                 seed: int = DEFAULT_SEED, state_dir: str | None = None) -> DataFrame:
    """``n`` weighted walks of at most ``length`` movies; restartable from ``state_dir``."""
    state = state_dir or new_run_dir(spark, "random_walks")
    return w.random_walks(transition_graph(spark, folder), state, n, length, seed)
