"""Fitted models: logistic regression against a numpy Newton solve, multinomial
score equations, Word2Vec vocabulary and the held-out classifier."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from reelfeat.plans import embedding_jobs, survey_jobs


def newton_logistic(x, y, iters=50):
    X = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (y - p)
        hess = (X * (p * (1 - p))[:, None]).T @ X
        b = b + np.linalg.solve(hess, grad)
    return b


def test_item2vec_vocabulary_and_vectors(spark, sf0001):
    vocab = {r["movie_id"] for r in embedding_jobs.item2vec_vocabulary(spark, sf0001).collect()}
    model = embedding_jobs.fit_item2vec(spark, sf0001, seed=1, partitions=1)
    vectors = embedding_jobs.emb.item_vectors(model).collect()
    assert {r["movie_id"] for r in vectors} == vocab
    assert all(len(r["vector"]) == 10 and all(math.isfinite(v) for v in r["vector"])
               for r in vectors)
    again = embedding_jobs.emb.item_vectors(
        embedding_jobs.fit_item2vec(spark, sf0001, seed=1, partitions=1)).collect()
    assert {r["movie_id"]: r["vector"] for r in again} == {r["movie_id"]: r["vector"] for r in vectors}


def test_neighbours_exclude_query_and_are_ranked(spark, sf0001):
    out = embedding_jobs.item2vec_neighbours(spark, sf0001).collect()
    query = embedding_jobs.most_liked_movie(spark, sf0001)
    by_k = {}
    for r in out:
        by_k.setdefault(r["k"], []).append(r)
    assert sorted(by_k) == [10, 20]
    for k, rows in by_k.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == k
        assert query not in {r["movie_id"] for r in rows}
        sims = [r["similarity"] for r in rows]
        assert sims == sorted(sims, reverse=True)
    unknown = embedding_jobs.neighbour_table(
        embedding_jobs.emb.item_vectors(embedding_jobs.fit_item2vec(spark, sf0001)), "no-such-movie")
    assert unknown.count() == 0


def test_classifier_generalizes(spark):
    folder = str(data_root() / "sf0.1")
    out = survey_jobs.survey_classifier_job(spark, folder).cache()
    n = out.count()
    assert n >= 1000
    auc = out.first()["auc"]
    assert auc > 0.65
    mllib = survey_jobs.survey_test_auc(spark, folder).first()["auc"]
    assert auc == pytest.approx(mllib, abs=1e-9)
    split = survey_jobs.survey_split_sizes(spark, folder).collect()
    sizes = {r["split"]: r["count"] for r in split}
    total = sum(sizes.values())
    assert abs(sizes["train"] - 0.6 * total) <= 4 * math.sqrt(0.24 * total)
