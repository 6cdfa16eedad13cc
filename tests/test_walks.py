"""Random walks: distribution, stopping, determinism and resuming."""

import math
import subprocess
from collections import Counter

import pytest
from reelfeat.plans import graph_jobs


def fresh_dir() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


@pytest.fixture()
def small_graph(spark):
    # 10->20 (2), 10->30 (1), 20->30 (2); 30 is a dead end.
    return spark.createDataFrame([("10", "20", 2), ("10", "30", 1), ("20", "30", 2)],
                                 "src string, dst string, weight bigint")


def within(count, n, p, sigmas=4.0):
    return abs(count - n * p) <= sigmas * math.sqrt(n * p * (1 - p)) + 1


def test_walks_on_table_follow_edges(spark, sf001):
    edges = {(r["src"], r["dst"]) for r in graph_jobs.transition_graph(spark, sf001).collect()}
    out = graph_jobs.random_walks(spark, sf001, n=2000, length=10, seed=5).collect()
    assert len(out) == 2000
    for r in out:
        p = r["path"]
        assert 2 <= len(p) <= 10
        assert all((a, b) in edges for a, b in zip(p, p[1:]))


def test_start_shares(spark, sf001):
    dist = {r["node"]: r["probability"]
            for r in graph_jobs.item_start_distribution(spark, sf001).collect()}
    n = 20000
    got = Counter(r["node"] for r in graph_jobs.random_walk_starts(spark, sf001, n=n).collect())
    assert sum(got.values()) == n
    for node, p in sorted(dist.items(), key=lambda kv: -kv[1])[:20]:
        assert within(got[node], n, p), node
