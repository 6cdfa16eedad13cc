"""Embedding jobs: Item2Vec over liked sequences, DeepWalk over weighted walks,
neighbour search and CSV export of embedding tables.

``partitions`` is the number of parts that Word2Vec trains in parallel; more of
them finish sooner and learn a little less from each pass."""

from __future__ import annotations

import uuid

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelfeat.functions.vectors import array_to_text
from reelfeat.operators import embeddings as emb
from reelfeat.operators import graph as g
from reelfeat.operators import next_item
from reelfeat.operators import sequences as seq
from reelfeat.operators import walks as w
from reelfeat.operators.clusters import cluster_directions, directions
from reelfeat.plans.common import liked, written
from reelfeat.plans.graph_jobs import liked_events
from reelfeat.session import new_run_dir
from reelfeat.sources.readers import read_embeddings, scan_csv

NEIGHBOUR_COUNTS = (20, 10)
WORD2VEC = dict(dim=10, window=5, partitions=10, min_count=5)
DEFAULT_SEED = 42


def item2vec_vocabulary(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Movies liked ``min_count`` times or more: exactly the Item2Vec vocabulary."""
    counts = (liked(spark, folder).groupBy(F.col("movie_id").cast("string").alias("movie_id"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.where(F.col("occurrences") >= min_count)


def fit_item2vec(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                 partitions: int = WORD2VEC["partitions"]) -> Word2VecModel:
    sentences = seq.user_sequences(liked_events(spark, folder)).select("sequence")
    params = dict(WORD2VEC, partitions=partitions)
    return emb.fit_word2vec(sentences, "sequence", seed=seed, **params)


def _saved(spark: SparkSession, model: Word2VecModel, job: str,
           target: str | None = None) -> tuple[str, Word2VecModel]:
    run = target or new_run_dir(spark, job)
    model.save(f"{run}/model")
    return run, Word2VecModel.load(f"{run}/model")


def item2vec_vectors(spark: SparkSession, folder: str, target: str | None = None,
                     partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """Skip-gram movie vectors from liked sequences; the fitted model is saved as ``target``/model."""
    _, model = _saved(spark, fit_item2vec(spark, folder, partitions=partitions), "item2vec", target)
    return emb.item_vectors(model)


def most_liked_movie(spark: SparkSession, folder: str) -> str | None:
    """The movie with the most liked rows (ties to the smaller ID), as a string."""
    row = (liked(spark, folder).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(1).collect())
    return str(row[0]["movie_id"]) if row else None


def neighbour_table(vectors: DataFrame, query: str | None,
                    ks: tuple[int, ...] = NEIGHBOUR_COUNTS) -> DataFrame:
    """(k, rank, movie_id, similarity) for each neighbour count in ``ks``."""
    vectors = vectors.cache()
    parts = [emb.similar_items(vectors, query, k, key="movie_id", vec="vector")
             .select(F.lit(k).cast("int").alias("k"), "rank", "movie_id", "similarity")
             for k in ks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item2vec_neighbours(spark: SparkSession, folder: str, query: str | None = None,
                        partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """The 20 and 10 nearest movies to ``query`` (default: the most-liked movie)."""
    query = query or most_liked_movie(spark, folder)
    return neighbour_table(emb.item_vectors(
        fit_item2vec(spark, folder, partitions=partitions)), query)


#: Stands for null in CSV files, so that an empty text stays one.
NO_VALUE = "\\N"


def write_vectors_csv(vectors: DataFrame, path: str, key: str = "movie_id",
                      vec: str = "vector") -> None:
    """One CSV line per vector: its ID and the comma-joined components (header included)."""
    (vectors.select(key, array_to_text(vec).alias("text"))
     .write.option("header", "true").option("nullValue", NO_VALUE).csv(path))


def item2vec_embeddings_job(spark: SparkSession, folder: str, query: str | None = None,
                            target: str | None = None,
                            partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """Fit Item2Vec, save the model, export vectors as CSV and the query's neighbours.

    These go below ``target``, by default a new folder.
    """
    query = query or most_liked_movie(spark, folder)
    run, model = _saved(spark, fit_item2vec(spark, folder, partitions=partitions),
                        "item2vec_job", target)
    vectors = emb.item_vectors(model).cache()
    write_vectors_csv(vectors, f"{run}/vectors_csv")
    neighbour_table(vectors, query).write.parquet(f"{run}/neighbours")
    return vectors


def walk_corpus(spark: SparkSession, folder: str, state_dir: str, n: int = 20000,
                length: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """The restartable walk corpus below ``state_dir`` (edge table kept there too)."""
    edges = g.edge_weights(seq.transition_pairs(liked_events(spark, folder)))
    return w.random_walks(edges, f"{state_dir}/walks", n, length, seed)


def fit_deepwalk(spark: SparkSession, folder: str, state_dir: str,
                 seed: int = DEFAULT_SEED,
                 partitions: int = WORD2VEC["partitions"]) -> Word2VecModel:
    walks = walk_corpus(spark, folder, state_dir, seed=seed).select("path")
    return emb.fit_word2vec(walks, "path", seed=seed, **dict(WORD2VEC, partitions=partitions))


def deepwalk_vectors(spark: SparkSession, folder: str,
                     partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """Skip-gram movie vectors from weighted random walks over the transition graph."""
    run = new_run_dir(spark, "deepwalk")
    return emb.item_vectors(fit_deepwalk(spark, folder, run, partitions=partitions))


def deepwalk_neighbours(spark: SparkSession, folder: str, query: str | None = None,
                        partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """The 20 and 10 nearest movies to ``query`` in the random-walk embedding."""
    query = query or most_liked_movie(spark, folder)
    run = new_run_dir(spark, "deepwalk")
    return neighbour_table(emb.item_vectors(
        fit_deepwalk(spark, folder, run, partitions=partitions)), query)


def deepwalk_embeddings_job(spark: SparkSession, folder: str, query: str | None = None,
                            state_dir: str | None = None,
                            partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """Edges kept, walks saved, model saved, vectors written as CSV.

    After a stop, a run with the same ``state_dir`` resumes the walks; by
    default every run has a folder of its own.
    """
    query = query or most_liked_movie(spark, folder)
    run = state_dir or new_run_dir(spark, "deepwalk_job")
    model = fit_deepwalk(spark, folder, run, partitions=partitions)
    run = f"{run}/results-{uuid.uuid4().hex}"
    model.save(f"{run}/model")
    vectors = emb.item_vectors(Word2VecModel.load(f"{run}/model")).cache()
    write_vectors_csv(vectors, f"{run}/vectors_csv")
    neighbour_table(vectors, query).write.parquet(f"{run}/neighbours")
    return vectors


def user_embeddings_job(spark: SparkSession, folder: str, target: str | None = None,
                        partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """Users in the movie embedding space: the mean vector of the movies they liked.

    ``movie_vectors`` and ``user_vectors`` go below ``target``, by default a new folder.
    """
    run = target or new_run_dir(spark, "user_embeddings")
    emb.item_vectors(fit_item2vec(spark, folder, partitions=partitions)).write.parquet(
        f"{run}/movie_vectors")
    vectors = spark.read.parquet(f"{run}/movie_vectors").withColumn(
        "movie_id", F.col("movie_id").cast("long"))
    emb.mean_vectors(liked(spark, folder), vectors, WORD2VEC["dim"]).write.parquet(
        f"{run}/user_vectors")
    return spark.read.parquet(f"{run}/user_vectors")


def vector_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as comma-joined components (the export text form) and its length."""
    e = read_embeddings(spark, folder)
    return e.select("vec_id", array_to_text("embedding").alias("text"),
                    F.when(F.col("embedding").isNotNull(), F.size("embedding"))
                    .cast("int").alias("n"))


def embedding_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write non-null embeddings as CSV (ID, text) with a header and read the folder back.

    Raises ``ValueError`` if what was read differs from what was to be written.
    """
    run = new_run_dir(spark, "embedding_csv")
    e = read_embeddings(spark, folder).where(F.col("embedding").isNotNull())
    write_vectors_csv(e, f"{run}/csv", key="vec_id", vec="embedding")
    found = scan_csv(spark, f"{run}/csv", T.StructType().add("vec_id", "long").add("text", "string"),
                     nullValue=NO_VALUE)
    if fingerprint(found) != fingerprint(e.select("vec_id", array_to_text("embedding").alias("text"))):
        raise ValueError(f"the vectors read from {run}/csv differ from those written")
    return found


def fingerprint(rows: DataFrame) -> tuple[int, int | None]:
    """Number of rows and sum of their hashes: equal for equal rows in any order."""
    hashed = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def similar_items(spark: SparkSession, folder: str, query: int | None = None,
                  k: int = 20) -> DataFrame:
    """Top ``k`` embeddings by cosine to ``query`` (default: the smallest usable vec_id)."""
    e = read_embeddings(spark, folder)
    if query is None:
        from reelfeat.functions.vectors import is_usable_vector
        query = e.where(is_usable_vector("embedding")).agg(F.min("vec_id")).first()[0]
    return emb.similar_items(e, query, k, key="vec_id", vec="embedding")


def similar_items_all(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Every usable embedding's ``k`` nearest other embeddings by cosine."""
    return emb.all_nearest_neighbours(read_embeddings(spark, folder), k)


def item_clusters_job(spark: SparkSession, folder: str, k: int = 20,
                      target: str | None = None) -> DataFrame:
    """Items with similar embeddings in ``k`` clusters, to browse a catalogue by kind.

    ``clusters`` goes below ``target``, by default a new folder, beside the scaled vectors.
    """
    run = target or new_run_dir(spark, "item_clusters")

    found = cluster_directions(directions(read_embeddings(spark, folder)),
                               lambda frame, name: written(frame, f"{run}/{name}"), k)
    return written(found, f"{run}/clusters")


def embedding_comparison_job(spark: SparkSession, folder: str, within: int = 10,
                             target: str | None = None,
                             partitions: int = WORD2VEC["partitions"]) -> DataFrame:
    """Where Item2Vec, DeepWalk and popularity place the last movie each user liked, after the one before.

    All three learn from histories without their last movie.  ``hit_rate`` is the share of a
    method's cases with the movie among the first ``within``.  Vectors, ranks and the ``report``
    of hit rates go below ``target``, by default a new folder.
    """
    run = target or new_run_dir(spark, "embedding_comparison")

    events = liked_events(spark, folder)
    cases, edges = next_item.without_last_step(written(seq.adjacent_pairs(events), f"{run}/pairs"))
    cases = written(cases.where("src <> dst"), f"{run}/cases")
    histories = written(seq.user_sequences(events).where("length > 1").select(
        F.slice("sequence", 1, F.col("length") - 1).alias("sequence")), f"{run}/histories")
    walks = w.random_walks(edges, f"{run}/walks", seed=DEFAULT_SEED)
    params = dict(WORD2VEC, partitions=partitions, seed=DEFAULT_SEED)
    ranks = [next_item.popularity_ranks(cases, emb.vocabulary_counts(histories, "sequence", 1))
             .withColumn("method", F.lit("popularity"))]
    for method, sentences, col in (("item2vec", histories, "sequence"), ("deepwalk", walks, "path")):
        vectors = written(emb.item_vectors(emb.fit_word2vec(sentences, col, **params)), f"{run}/{method}_vectors")
        ranks.append(next_item.cosine_ranks(cases, vectors).withColumn("method", F.lit(method)))
    ranked = written(ranks[0].unionByName(ranks[1]).unionByName(ranks[2]), f"{run}/ranks")
    hit = F.coalesce(F.col("target_rank") <= within, F.lit(False)).cast("double")
    report = written(ranked.groupBy("method").agg(F.avg(hit).alias("hit_rate")), f"{run}/report")
    return ranked.join(F.broadcast(report), "method").select(  # three rows
        "method", "user_id", F.col("src").cast("long").alias("previous"),
        F.col("dst").cast("long").alias("target"), "target_rank", "hit_rate")
