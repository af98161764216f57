"""Hard negatives against a full comparison of all made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, key string"


def all_pairs(rows, step):
    valid = [(v, [int(np.floor(256 * float(np.float32(x)))) for x in e], n) for v, e, n, *_ in rows
             if v is not None and n is not None and e is not None and all(x is not None and np.isfinite(x) for x in e)]
    out = []
    for anchor, vector, label in valid:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, e)), v, n) for v, e, n in valid if v != anchor)
        for s, v, n in [x for x in scored if x[2] == label][:5]:
            near = [(t, w) for t, w, m in scored if m != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(anchor, v, rank, w, -s, -t) for rank, (t, w) in enumerate(near, 1)]
    return sorted(out)


def vectors(rng, n, size):
    """Vectors in clusters, with repeats of one vector, nulls, NaN, infinity and lengths that differ."""
    centre = rng.standard_normal((4, size))
    rows = []
    for i in range(n):
        e = (centre[i % 4] + 0.5 * rng.standard_normal(size)).astype(np.float32).tolist()
        if i % 3 == 0:
            e = centre[0].astype(np.float32).tolist()
        if i % 31 == 5:
            e = [None, e[:4], [*e[:-1], None], [*e[:-1], float("nan")], [*e[:-1], float("inf")], []][i % 6]
        rows.append((i if i % 40 != 7 else None, e, int(rng.integers(0, 3)) if i % 29 else None, "clash", "clash"))
    return rows


@pytest.mark.parametrize("size", [3, 20])
def test_equal_to_comparing_all(spark, size):
    rows = vectors(np.random.default_rng(size), 600, size)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, 10)


def test_many_passes_give_the_same(spark, monkeypatch):
    rows = vectors(np.random.default_rng(9), 300, 8)
    monkeypatch.setattr(mining, "ANCHORS_PER_PASS", 10)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, 10)


def test_no_vectors_and_no_anchors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = vectors(np.random.default_rng(9), 30, 8)
    assert mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
