"""Rule counts against plain Python, and the forest's verdict on documents it hasn't seen."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from atelier.llm.quality import best_limit, judge_quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), n < 50 or 100 * len(covered) > 50 * n


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
TEXTS = [
    None, "", "\n\n", "a b c a b c a b c", "a b\na b\n a b\na b", "é\nü é\né", "a\x0bb\x0cc\r\nd\x1ce f <b>&", "x\n" * 70,
    "a a a a", "a b c d a b c", "one", " lead\ntrail \n lead", "w " * 40_000, "a b c", "a b c",
]


def check(df, labels):
    rows = judge_quality(df, labels).collect()
    texts = {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}
    assert len(rows) == df.count()
    for r in rows:
        assert tuple(r[n] for n in NAMES) == plain(texts[r.doc_id]), repr(texts[r.doc_id])[:80]
        assert not (r.base_failed and r.kept)
    return {r.doc_id: r.kept for r in rows}


def test_counts(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = corpus(TEXTS).withColumns({"quality": F.lit("x"), "n_words": F.lit(None), "score": F.lit(3)})
    check(docs, none)
    check(docs, spark.createDataFrame([(10, 1), (17, None), (None, 1), (18, 0)], none.schema))
    assert judge_quality(corpus([]), none).collect() == []


def test_unseen_junk_is_rejected_and_clean_text_kept(spark, corpus):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    clean = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(80, 300))) + "."
    junk = lambda: " ".join(rng.choice(words) + rng.choice(["###", "$$", "||"]) for _ in range(200))
    texts = [junk() if i % 5 == 0 else clean() for i in range(600)]
    labels = spark.createDataFrame([(10 + i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    kept = check(corpus(texts), labels)
    unseen = range(300, 600)
    assert np.mean([kept[10 + i] for i in unseen if i % 5]) > 0.98
    assert np.mean([kept[10 + i] for i in unseen if i % 5 == 0]) < 0.05


def test_given_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    kept = check(docs, labels)
    rows = [r for r in labels.collect() if r.quality is not None]
    assert np.mean([kept[r.doc_id] for r in rows if r.quality == 0]) < 0.1


def test_limit():
    assert best_limit(np.array([0.9, 0.8, 0.2]), np.array([False, False, True])) == 0.5
    assert best_limit(np.array([0.9, 0.2]), np.array([True, False])) == float("inf")
    assert best_limit(np.array([0.5, 0.5]), np.array([True, False])) == float("inf")
    assert best_limit(np.array([0.5]), np.array([False])) < 0.5
