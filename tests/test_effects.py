"""Rating effects equal the solution of the whole linear system."""

import numpy as np
import pytest

from reelfeat.operators.effects import rating_effects


def solved(rows):
    ends = sorted({("user", u) for u, _, _ in rows} | {("movie", m) for _, m, _ in rows})
    at = {end: i for i, end in enumerate(ends)}
    matrix, right = np.eye(len(ends)), np.zeros(len(ends))
    mean = sum(v for _, _, v in rows) / len(rows)
    for u, m, v in rows:
        pair = [at["user", u], at["movie", m]]
        matrix[np.ix_(pair, pair)] += 1
        right[pair] += v - mean
    effects = np.linalg.solve(matrix, right)
    return {end: mean + effects[i] for end, i in at.items()}


@pytest.mark.parametrize("rows", [[], [(1, 1, 3.0)], [(1, 1, 5.0), (1, 1, 1.0), (2, 1, 4.5)]])
def test_effects_of_few_ratings(spark, tmp_path, rows):
    def settle(frame, name):
        frame.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, value double")
    found = {(r["kind"], r["id"]): r["adjusted"] for r in rating_effects(ratings, settle).collect()}
    assert found == pytest.approx(solved(rows) if rows else {})
