"""Codes and codebooks against plain loops over all entries."""

import hashlib
import math
import random

from atelier.llm.vector_codes import compress, compressed
from atelier.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def brute_force(rows, parts, entries, rounds):
    kept = sorted(
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v, p: min((apart(cut(v, p), e), j) for j, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            of = [nearest(v, p)[1] for _, v, _ in kept]
            groups = [[cut(v, p) for (_, v, _), o in zip(kept, of, strict=True) if o == j] for j in range(len(books[p]))]
            books[p] = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else e for g, e in zip(groups, books[p], strict=True)]
    out = {}
    for i, v, label in kept:
        found = [nearest(v, p) for p in range(parts)]
        out[i] = ("".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found), label)
    return out, books


def rows(n, length, seed=3):
    rng = random.Random(seed)
    out = [(i * 3, [rng.gauss(0, 0.2) for _ in range(length)], rng.choice([None, 0, 1, 2])) for i in range(n)]
    out += [(n * 3 + i, out[0][1], 1) for i in range(40)]  # one vector many times
    odd = [None, [], [None] + [0.1] * (length - 1), [math.nan] * length, [math.inf] + [0.0] * (length - 1)]
    return out + [(n * 9 + i, v, 0) for i, v in enumerate(odd)]


def frame(spark, data):
    return spark.createDataFrame([(i, v, label, "mine", 7) for i, v, label in data], SCHEMA).repartition(5)


def as_stored(df):
    return [(r.vec_id, r.embedding, r.label) for r in df.collect()]


def test_codes_equal_plain_loops(spark):
    df = frame(spark, rows(400, 32))
    expected, books = brute_force(as_stored(df), 16, 64, 2)
    got = compress(df).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {i: v[:2] for i, v in expected.items()}
    sums = {}
    for _, error, label in expected.values():
        sums[label] = sums.get(label, 0) + error
    assert all(r.label_error == sums[expected[r.vec_id][2]] for r in got)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}


def test_many_rounds_and_few_rows(spark):
    df = frame(spark, rows(150, 6, seed=5))
    expected, _ = brute_force(as_stored(df), 2, 12, 7)
    codes, _ = compressed(whole_vectors(df), parts=2, entries=12, rounds=7)
    assert {r.vec_id: (bytes(r.codes).hex(), r.error) for r in codes.collect()} == {i: v[:2] for i, v in expected.items()}
    three = frame(spark, rows(3, 16)[:3])
    expected, _ = brute_force(as_stored(three), 16, 64, 2)
    assert {r.vec_id: (r.code, r.error) for r in compress(three).collect()} == {i: v[:2] for i, v in expected.items()}


def test_no_rows(spark):
    assert compress(frame(spark, rows(3, 16)).where("vec_id < 0")).collect() == []
