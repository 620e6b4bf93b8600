"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm import hard_negatives
from tidecast.llm.hard_negatives import bounds, mine

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, score string"


def by_all_pairs(rows, percent=80, most=5):
    rows = {r[0]: (r[1], [math.floor(256 * float(np.float32(x))) for x in r[2]]) for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])}
    found = []
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scores if rows[i][0] == label][:most]:
            hard = [(-s, i) for s, i in scores if rows[i][0] != label and percent * positive <= -100 * s <= 100 * positive][:most]
            found += [(anchor, p, rank, i, positive, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(found)


def made(count, size, seed):
    """Made-up vectors around a few directions; many share coarse values, so that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    vectors = np.round((centres[rng.integers(0, 6, count)] + 0.3 * rng.normal(size=(count, size))) * 4) / 16
    return [(i, int(rng.integers(0, 3)), v.tolist(), 0, "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size, seed", [(2, 1), (12, 2)])
def test_equals_all_pairs(spark, monkeypatch, size, seed):
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 20)
    rows = made(500, size, seed)
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    want = by_all_pairs(rows)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_odd_rows(spark):
    rows = made(120, 4, 3)
    odd = [
        (200, None, [1.0] * 4, 0, ""), (210, 1, None, 0, ""), (220, 1, [1.0, None, 0.0, 0.0], 0, ""), (230, 1, [float("nan")] * 4, 0, ""),
        (240, 2, [float("inf")] * 4, 0, ""), (250, 1, [0.0] * 4, 0, ""), (260, 1, [], 0, ""), (270, 7, [1.0, 1.0, 1.0, 1.0], 0, ""), (None, 1, [1.0] * 4, 0, ""),
    ]
    # every row twice
    got = mine(spark.createDataFrame((rows + odd) * 2, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows + odd)


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_no_score_exceeds_its_bound():
    rng = np.random.default_rng(4)
    members, rows = rng.normal(size=(9, 5)) + 2, rng.normal(size=(300, 5))
    limit = np.linalg.norm(members, axis=1)[:, None] * bounds(members, rows)
    assert (members @ rows.T <= limit).all()
