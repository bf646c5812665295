"""The trie against a dictionary."""

import numpy as np

from atelier.llm.trie import KEY_BITS, STEPS, Rising, Trie, coded, decoded


def test_rising_numbers():
    rng = np.random.default_rng(2)
    for n, top in [(1, 1), (5, 3), (1000, 50), (1000, 2**40), (3000, 2**62), (200, 1)]:
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
        coded_values = Rising.of(values)
        index = np.arange(n)
        assert (coded_values.at(index) == values).all()
        asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, top + 5, 500, dtype=np.uint64)])
        begin = rng.integers(0, n + 1, len(asked))
        end = np.minimum(n, begin + rng.integers(0, n + 1, len(asked)))
        expected = np.clip(np.searchsorted(values, asked), begin, end)
        assert (coded_values.successor(asked, begin, end) == expected).all()


def test_followers(tmp_path):
    rng = np.random.default_rng(3)
    pairs = {(int(c), int(w)): 0.0 for c, w in zip(rng.integers(0, 300, 5000), rng.integers(0, 900, 5000), strict=True)}
    pairs |= {(2**KEY_BITS - 1, w): 0.0 for w in (0, 5, 2**KEY_BITS - 1)}
    order = sorted(pairs)
    probability = rng.random(len(order)) ** 9 + 1e-12
    contexts, counts = np.unique(np.array([c for c, _ in order], np.uint64), return_counts=True)
    followers = np.array([w for _, w in order], np.uint64)
    path = str(tmp_path / "trie")
    Trie.of(contexts, counts, followers, coded(probability)).write(path)
    known = dict(zip(order, probability, strict=True))
    asked = order + [(c, w + 1) for c, w in order[:-1]] + [(301, 4), (2**KEY_BITS - 2, 0)]
    got = decoded(Trie.open(path).find(*np.array(asked, np.uint64).T.copy()))
    expected = np.array([known.get(pair, 0) for pair in asked])
    assert ((got > 0) == (expected > 0)).all()
    assert np.allclose(got, expected, rtol=np.log(10) / STEPS)


def test_nothing_stored(tmp_path):
    none = np.zeros(0, np.uint64)
    path = str(tmp_path / "trie")
    Trie.of(none, none.astype(np.int64), none, none.astype(np.uint16)).write(path)
    assert Trie.open(path).find(np.array([4], np.uint64), np.array([7], np.uint64)).tolist() == [0]
