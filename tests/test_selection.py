"""Choosing among models, next-item ranks, clusters and walkers, against brute force on made-up rows."""

import math
import subprocess
from collections import defaultdict

import numpy as np
import pytest
from reelfeat.plans import embedding_jobs, graph_jobs


def fresh_dir() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


def writer():
    run = fresh_dir()

    def write(frame, name):
        frame.write.parquet(f"{run}/{name}")
        return frame.sparkSession.read.parquet(f"{run}/{name}")

    return write


def check_clusters(rows, vectors, k):
    """Similarities belong to the members' mean, and hardly a vector is closer to another centre."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    members = defaultdict(list)
    for r in rows:
        members[r["cluster"]].append(r["vec_id"])
    assert set(unit) == {r["vec_id"] for r in rows} and len(rows) == len(unit)
    assert set(members) <= set(range(k))
    centre = {c: np.mean([unit[i] for i in ids], axis=0) for c, ids in members.items()}
    centre = {c: x / np.linalg.norm(x) for c, x in centre.items()}
    astray = 0
    for r in rows:
        own = unit[r["vec_id"]] @ centre[r["cluster"]]
        assert r["similarity"] == pytest.approx(own, abs=1e-9)
        astray += max(unit[r["vec_id"]] @ x for x in centre.values()) > own + 1e-9
    assert astray <= 0.01 * len(rows)
    return members


def test_embedding_comparison_reports_every_method(spark, sf0001):
    rows = embedding_jobs.embedding_comparison_job(spark, sf0001, partitions=1).collect()
    methods = defaultdict(list)
    for r in rows:
        assert r["previous"] != r["target"]
        methods[r["method"]].append(r)
    assert set(methods) == {"popularity", "item2vec", "deepwalk"}
    assert len({frozenset(r["user_id"] for r in own) for own in methods.values()}) == 1
    for own in methods.values():
        hits = sum(r["target_rank"] is not None and r["target_rank"] <= 10 for r in own)
        assert own[0]["hit_rate"] == pytest.approx(hits / len(own))


def test_walkers_of_every_movie(spark, sf0001):
    rows = graph_jobs.random_walk_step_many(spark, sf0001, steps=3)
    movies = graph_jobs.liked_events(spark, sf0001).select("movie_id").distinct().count()
    assert rows.count() == rows.select("node", "copy", "step").distinct().count() == movies * 30
