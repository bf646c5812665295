"""Fingerprints: sums that ignore the order of paragraphs, and likeness."""

import hashlib

from pyspark.sql import functions as F

from atelier.llm.fingerprints import combined, edited_fingerprints, fingerprints, likeness


def prints(df):
    return {r.doc_id: r.fingerprint for r in fingerprints(df, ["doc_id"]).collect()}


def test_order_of_paragraphs_does_not_matter(corpus):
    got = prints(corpus(["a b.\nc d.\ne", "e\na b.\nc d.", "a b.\nc d.\ne\ne", "a b. c d.\ne"]))
    assert got[10] == got[11]
    assert len({tuple(v) for v in got.values()}) == 3


def test_paragraphs_can_be_added_and_removed(spark, corpus):
    df = fingerprints(corpus(["one. two.\nthree", "four", "one. two.\nthree\nfour"]), ["doc_id"])
    a, b, both = (df.where(F.col("doc_id") == i).select(F.col("fingerprint").alias(n)) for i, n in ((10, "a"), (11, "b"), (12, "ab")))
    row = a.join(b).join(both).select(
        (combined(F.col("a"), F.col("b")) == F.col("ab")).alias("added"),
        (combined(F.col("ab"), F.col("b"), remove=True) == F.col("a")).alias("removed"),
        likeness(F.col("a"), F.col("ab")).alias("part"),
    ).first()
    assert row.added and row.removed and 0.4 < row.part < 1


def test_edited_copies(corpus):
    long = "\n".join(f"Sentence {i} of a text. It goes on for {i * i} words." for i in range(60))
    texts = ["héllo wörld", None, "", "abcdefgh", long, long, "x"]
    rows = {r.doc_id: r for r in edited_fingerprints(corpus(texts)).collect()}
    assert sorted(rows) == list(range(10, 17))
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        after = plain[(i + 1) % len(plain)]
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert rows[10 + i].n_chars == len(text)
        assert rows[10 + i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[10 + i].near_edited <= 1 and 0 <= rows[10 + i].near_next <= 1
    assert rows[11].fingerprint == rows[12].fingerprint and rows[14].fingerprint == rows[15].fingerprint
    assert rows[14].near_next == 1 and rows[14].near_edited > 0.6 and rows[15].near_next < 0.4


def test_very_long_texts(corpus):
    texts = ["\n".join(f"{name} {i}." for i in range(100_000)) for name in ("one", "other")]
    assert all(0.5 < r.near_edited < 0.95 for r in edited_fingerprints(corpus(texts)).collect())


def test_texts_without_breaks(corpus):
    spaced = [" ".join(f"{name}{i * i}" for i in range(400)) for name in ("one", "other")]
    unspaced = ["".join(chr(first + i) for i in range(800)) for first in (0x4E00, 0x6000)]
    for texts in (spaced, unspaced):
        assert all(r.near_edited > 0.5 and r.near_next < 0.4 for r in edited_fingerprints(corpus(texts)).collect())


def test_odd_tables(spark, corpus):
    assert edited_fingerprints(corpus([])).collect() == []
    assert [r.near_next for r in edited_fingerprints(corpus(["alone"])).collect()] == [1.0]
    twice = corpus(["b", "c"]).union(corpus(["a"])).union(corpus(["b"])).withColumn("next_id", F.lit("other"))
    rows = edited_fingerprints(twice).collect()
    assert sorted((r.doc_id, r.n_chars) for r in rows) == [(10, 1), (11, 1)]
