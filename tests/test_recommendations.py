"""Recommendations, audience overlap and user vectors against brute force on made-up ratings."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelfeat.operators import history


def test_history_sees_only_earlier_moments(spark):
    day = history.DAY
    rows = [(1, 5, 4.0), (1, 5, 2.0), (1, 6, 1.0), (1, day + 1, 5.0), (1, 9 * day, 3.0), (2, 6, 1.0),
            (1, -3, 0.5)]
    found = history.with_history(spark.createDataFrame(rows, "user_id long, ts long, value double"),
                                 {"user_id": "user"}).collect()
    assert len(found) == len(rows)
    for r in found:
        before = [v for u, t, v in rows if u == r["user_id"] and t < r["ts"]]
        assert r["user_count"] == len(before)
        assert r["user_avg"] == (pytest.approx(np.mean(before)) if before else None)


def test_history_over_many_spans_shuffles_rows_once_for_each_key(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(3), rng.randrange(-5, 40) * 10 * history.DAY, rng.randrange(1, 11) / 2) for _ in range(200)]
    known = history.with_history(spark.createDataFrame(rows, "user_id long, ts long, value double"),
                                 {"user_id": "user"})
    # One for the rows; the totals of the spans need one to add them up and one to bring them in order.
    assert known._jdf.queryExecution().sparkPlan().toString().count("Window") == 2
    assert known._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4
    found = known.collect()
    assert len(found) == len(rows)
    for r in found:
        before = [v for u, t, v in rows if u == r["user_id"] and t < r["ts"]]
        assert (r["user_count"], r["user_avg"]) == (
            len(before), pytest.approx(np.mean(before)) if before else None)
