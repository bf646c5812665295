"""Near duplicates against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from atelier.llm.neardup import candidates, near_duplicates, places


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Component of each text by id, comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    having = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in having.values() for k, a in enumerate(ids) for b in ids[k + 1 :]}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def check(docs):
    expected = brute_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_small_and_odd_texts(corpus):
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three four five", "One two\nthree four five", "É é", "é é", "x " * 3000, "x " * 10]
    check(corpus(texts).withColumns({"component_id": F.lit("mine"), "kept": F.lit(1), "key": F.lit(2)}))


def test_a_large_group_of_edited_copies(corpus):
    rng = random.Random(3)
    base = [str(rng.random()) for _ in range(200)]
    texts = []
    for i in range(400):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(200)] = str(rng.random())
        texts.append(" ".join(words if i % 10 else [str(rng.random()) for _ in range(60)] + words[:30]))
    check(corpus(texts))


def test_given_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_parts_of_a_large_cluster_meet(corpus, monkeypatch):
    monkeypatch.setattr("atelier.llm.neardup.PART_SHINGLES", 4000)
    words = [str(i * i) for i in range(300)]
    check(corpus([" ".join(words[:290] + [f"copy{i}"]) for i in range(120)]))


def test_two_copies_too_long_for_one_task(corpus):
    text = " ".join(map(str, range(1_600_000)))
    rows = near_duplicates(corpus([f"{text} one", f"{text} other"])).collect()
    assert [r.component_id for r in rows] == [10, 10]


def test_similar_pairs_in_a_large_family(corpus, monkeypatch):
    monkeypatch.setattr("atelier.llm.neardup.PART_SHINGLES", 4000)
    rng = random.Random(5)
    shared, texts = [str(rng.random()) for _ in range(150)], []
    for _ in range(150):
        own = [str(rng.random()) for _ in range(50)]
        texts += [" ".join([*shared, *own[:k], *(str(rng.random()) for _ in range(50 - k))]) for k in (50, 28)]
    check(corpus(texts))


def test_all_documents_of_a_key_are_compared(spark):
    # a is like b and d, and c like d; in the key's order they are a, c, b, d
    parts = {1: [0] + [1] * 127, 2: [1] + [3] * 52 + [1] * 23 + [4] * 52, 3: [2] + [1] * 75 + [2] * 52, 4: [3] + [3] * 52 + [1] * 75}
    sets = spark.createDataFrame([(i, bytearray(v), [7]) for i, v in parts.items()], "doc_id long, signature binary, keys array<long>")
    assert {(r.a, r.b) for r in candidates(sets, places(sets)).collect()} == {(1, 3), (1, 4), (2, 4)}


def test_empty_table(corpus):
    assert near_duplicates(corpus([])).collect() == []
