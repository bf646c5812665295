"""Scores against counts in dictionaries, and how well unseen texts are predicted."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from atelier.llm import language_model
from atelier.llm.language_model import ADDED, PRIOR, score_texts

LEARNED = "doc_id % 5 != 0"
END = "\n"


def tokens(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower) + [END]


def brute_force(texts):
    learned = [tokens(t) for i, t in texts if i % 5]
    count = Counter(w for t in learned for w in t)
    pairs = Counter((a, b) for t in learned for a, b in zip([END, *t], t, strict=False))
    n, v = sum(count.values()), len(count)
    alone = lambda w: (count[w] + ADDED) / (n + ADDED * (v + 1))
    after = lambda a, b: (pairs[a, b] + PRIOR * alone(b)) / (count[a] + PRIOR)
    out = []
    for i, text in texts:
        t = tokens(text)
        base = sum(math.log10(alone(w)) for w in t)
        score = sum(math.log10(after(a, b)) for a, b in zip([END, *t], t, strict=False))
        out.append((i, len(t), sum(count[w] > 0 for w in t), n, base, score))
    return sorted(out)


def check(docs):
    got = sorted(tuple(r) for r in score_texts(docs, F.expr(LEARNED)).collect())
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()])
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    for (*_, base, score), (_, n, _, _, base_expected, expected_score) in zip(got, expected, strict=True):
        assert base == pytest.approx(base_expected)
        assert abs(score - expected_score) <= n / 4000  # half a step for each token


def walk(rng, n):
    """A text whose next word mostly follows from the one before."""
    at, out = 0, []
    for _ in range(n):
        at = (at * 7 + rng.choice([1, 1, 1, 2, 3])) % 90 if rng.random() < 0.9 else rng.randrange(90)
        out.append(f"W{at}")
    return " ".join(out)


def test_scores(corpus):
    rng = random.Random(5)
    texts = [None, "", " \n ", "é Ü x", "the " * 3000, "THE the tHe"] + [walk(rng, rng.randrange(60)) for _ in range(150)]
    texts += [texts[-1]] * 5 + ["x" * 40_000]
    check(corpus(texts).repartition(5).withColumns({"training": F.lit(None), "block": F.lit("mine")}))


def test_small_blocks_and_many_shards(corpus, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    rng = random.Random(6)
    check(corpus([walk(rng, 50) for _ in range(60)]).repartition(9))


def test_nothing_to_learn_from(corpus):
    docs = corpus(["a b", "c"], first=10).where("doc_id = 10")
    assert [tuple(r)[:4] for r in score_texts(docs, F.expr(LEARNED)).collect()] == [(10, 3, 0, 0)]
    assert score_texts(docs.where("doc_id < 0"), F.expr(LEARNED)).collect() == []


def test_unseen_texts_are_predicted_better_than_by_words_alone(corpus):
    rng = random.Random(7)
    unseen = score_texts(corpus([walk(rng, 200) for _ in range(300)]), F.expr(LEARNED)).where(f"NOT ({LEARNED})")
    base, score, n = unseen.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert score / n > base / n + 0.5
