"""Hard negatives compared with a comparison of all rows, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpath.llm import hard_negatives
from adpath.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, block string"


def by_brute_force(rows, every, count=5, low=80, high=100):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    values = np.array([[math.floor(256 * float(x)) for x in r[1]] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = values @ values[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:count]:
            fit = [i for i in order if labels[i] != labels[a] and low * score[p] <= 100 * score[i] <= high * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fit[:count])}
    return out


@pytest.mark.parametrize("groups", [3, 60])
def test_all_hard_negatives_are_found(spark, monkeypatch, groups):
    # Small trees and blocks of anchors, so that answers of several are merged.
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(groups, 12))
    vectors = np.float32(centres[draw.integers(0, groups, 1500)] + 0.3 * draw.normal(size=(1500, 12)))
    # A third of the rows is one vector, so most scores tie.
    vectors[::3] = vectors[0]
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    bad = [(9000, None, 1), (9010, [1.0, None], 1), (9020, [float("nan")], 1), (9030, [float("inf")], 1), (9040, [1.0], None), (None, [1.0], 1)]
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows + bad], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == by_brute_force(rows, 10)


def test_short_and_missing_vectors(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.9, 0.1, 5.0], 2), (3, [], 2), (4, [0.0, 0.0], 3)]
    table = spark.createDataFrame([(*row, "", "", "") for row in rows], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") == 0).collect()]
    assert found == [(0, 1, 1, 2, 65536, 256 * 230 + 128 * 25)]
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert mine_hard_negatives(table, F.col("vec_id") == 77).collect() == []
