"""Hard negatives against every inner product, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score int"


@pytest.mark.parametrize("largest", [3, 300, 100_000, 30_000_000])
def test_packed_products(largest):
    rng = np.random.default_rng(largest)
    one, two = (rng.integers(-largest, largest + 1, (n, 33)).astype(float) for n in (7, 23))
    for a, b in ((one, two), (-abs(one), abs(two)), (abs(one), -abs(two)), (0 * one, two)):
        assert (hard_negatives.packed_products(a, b) == a.astype(int) @ b.astype(int).T).all()


def test_against_all_pairs(spark):
    rng = random.Random(2)
    rows = [(k, rng.randrange(3), [rng.choice([-0.5, 0.1, 0.25, 0.3]) for _ in range(6)], 1) for k in range(240)]
    rows += [(300, None, [1.0] * 6, 1), (301, 1, None, 1), (302, 1, [1.0, None] * 3, 1), (303, 1, [math.inf] * 6, 1), (None, 1, [1.0] * 6, 1),
             (304, 1, [0.9, 0.9], 1), (305, 2, [], 1), (306, 1, [math.nan] * 6, 1), (310, 7, [0.5] * 6, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    usable = {k: (label, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (6 - len(v))) for k, label, v, _ in rows
              if None not in (k, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, other) for k, (other, v) in usable.items() if k != anchor)
        for positive, own, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            want += [(anchor, own, n + 1, s[1], -positive, -s[0]) for n, s in enumerate(near)]
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 100
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.filter("false"), F.lit(True)).count() == 0
