"""Hard negatives against all pairs, and how many leaves a search passes over."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from atelier.llm import negatives
from atelier.llm.negatives import grown, hard_negatives, leaves_within, lengthened, placed
from atelier.llm.vectors import whole_vectors


def all_pairs(rows, every):
    kept = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for i, a, label in kept:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), j, other) for j, b, other in kept if j != i)
        for near, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -near <= 100 * -s[0] <= 95 * -near]
            out |= {(i, j, rank, k, -near, -far) for rank, (far, k, _) in enumerate(fits[:3], 1)}
    return out


def rows(n, groups=12, length=10, seed=4, spread=0.4):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(groups)]
    out = []
    for i in range(n):
        at = rng.randrange(groups)
        out.append((i, [c + rng.gauss(0, spread) for c in centres[at]], None if rng.random() < 0.05 else at // 3))
    out += [(n + i, out[1][1], i % 2) for i in range(150)]  # one vector many times, under two labels
    out += [(n + 200, None, 1), (n + 201, [], 1), (n + 202, [math.nan] * length, 1), (n + 203, [0.0] * length, 1)]
    return out


def found(spark, data, every):
    df = spark.createDataFrame([(i, v, label, 5) for i, v, label in data], "vec_id long, embedding array<float>, label int, rank int")
    stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    result = hard_negatives(whole_vectors(df.repartition(6)), F.col("vec_id") % every == 0)
    return {tuple(r) for r in result.collect()}, all_pairs(stored, every)


def test_equal_to_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 40)
    monkeypatch.setattr(negatives, "SLICE_ROWS", 50)
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 300)
    got, expected = found(spark, rows(900), 7)
    assert expected and got == expected


def test_few_rows(spark):
    for n in (0, 1, 3):
        got, expected = found(spark, rows(5)[:n], 1)
        assert got == expected


def test_searches_pass_over_leaves():
    x = np.floor(np.array([v for _, v, _ in rows(4000, spread=0.1)[:4000]]) * 256)
    square = (x**2).sum(1).max()
    nodes = grown(lengthened(x, square), 60)
    leaf = placed(lengthened(x, square), nodes, measure=True)
    asked = x[:50]
    score = asked @ x.T
    low = np.sort(score, axis=1)[:, -6]
    needed = {(i, at) for at, rows_ in leaves_within(asked, low, low * 2 + 10**7, nodes, square) for i in rows_}
    assert {(i, leaf[j]) for i, j in zip(*np.nonzero(score >= low[:, None]), strict=True)} <= needed
    assert len(needed) < 0.5 * 50 * (leaf.max() + 1)
