"""Repeated strings against a dictionary of every string of 100 bytes."""

import hashlib
import random

from pyspark.sql import functions as F

from atelier.llm.repeats import describe_repeats, drop_repeats


def brute_force(texts):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(docs):
    rows = describe_repeats(docs).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert got == brute_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_passages(corpus):
    rng = random.Random(1)
    new = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [new(n) for n in (99, 100, 101, 130, 400, 2000)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 250, "ab" * 300, new(300) * 3]
    texts += [new(rng.randrange(200)) + rng.choice(shared) + new(rng.randrange(90)) + rng.choice(shared)[rng.randrange(60) :] for _ in range(250)]
    docs = corpus(texts)
    check(docs.repartition(7).withColumns({"spans": F.lit("mine"), "kind": F.lit(1)}))


def test_given_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_odd_tables(corpus):
    assert describe_repeats(corpus([])).collect() == []
    long = "".join(str(i) for i in range(200))
    twice = corpus([long, None]).union(corpus([long]))
    assert [r.n_removed for r in describe_repeats(twice).orderBy("doc_id").collect()] == [0, 0, 0]


def test_cut_texts(corpus):
    base = "".join(chr(200 + i % 50) + str(i) for i in range(60))
    docs = corpus([base, "é" + base + "ü", None])
    rows = drop_repeats(docs).orderBy("doc_id").collect()
    assert drop_repeats(docs).columns == docs.columns
    assert [r.text for r in rows] == [base, "éü", None]
