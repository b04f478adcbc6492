"""Hard negatives against brute force over made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives
from tidewater.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, anchor string"


def brute_force(rows, anchors):
    """Rows as (id, label, scaled vector)."""
    found = {}
    for a, of, x in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), b, label) for b, label, y in rows if b != a)
        like = [(b, -s) for s, b, label in scored if label == of][:5]
        for positive, high in like:
            ok = [(b, -s) for s, b, label in scored if label != of and 30 * high <= -100 * s <= 90 * high][:10]
            for rank, (b, s) in enumerate(ok, 1):
                found[a, positive, rank] = (b, high, s)
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 129, 40), (130, 67, 99)])
@pytest.mark.parametrize("size", [200, 1 << 20, 1 << 28])
def test_product_is_exact(shape, size):
    r = np.random.default_rng(3)
    a, b = r.integers(-size, size, shape[:2]), r.integers(-size, size, shape[1:])
    assert (strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("sent", [64 << 20, 4000])
def test_negatives_match_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(hard_negatives, "SENT_BYTES", sent)
    monkeypatch.setattr(hard_negatives, "TILE", 50)
    r = np.random.default_rng(8)
    vectors = r.normal(0.1, 0.2, (400, 40)).astype(np.float32)
    vectors[300:380] = vectors[7]  # many ties
    labels = r.integers(0, 4, 400)
    rows = [(i, vectors[i].tolist(), int(labels[i]), "x", "x", "x") for i in range(400)]
    rows += [(400, None, 1, "x", "x", "x"), (500, [1.0] * 40, None, "x", "x", "x"), (600, [], 1, "x", "x", "x"),
             (700, [math.nan] * 40, 1, "x", "x", "x"), (800, [None] * 40, 1, "x", "x", "x"),
             (None, [1.0] * 40, 1, "x", "x", "x"), (900, [0.5, 1.0], 2, "x", "x", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mine_hard_negatives(df, F.col("vec_id") % 20 == 0)
    plain = [(i, c, [math.floor(256 * x) for x in v]) for i, v, c, *_ in rows
             if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    assert {(g.anchor_id, g.positive_id, g.rank): (g.negative_id, g.positive_score, g.negative_score)
            for g in got.collect()} == brute_force(plain, {i for i, *_ in plain if i % 20 == 0})


def test_empty_tables_and_tables_without_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "x", "x", "x")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(False)).count() == 0 == mine_hard_negatives(one, F.lit(True)).count()
