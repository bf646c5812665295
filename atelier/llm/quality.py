"""Quality rules: statistics of each text, fixed limits, and an isolation forest for odd combinations.

An isolation forest splits documents at random until each stands alone; a document unlike the others
does so after few splits.  It is grown on the statistics of documents labelled good, and the limit on
its score is the one that best tells labelled good and bad documents apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared import documents, keep
from atelier.llm.text import blocks, mix, prefix_hash, span_hash, utf8, window_hash, words

#: Labelled documents that the forest and its limit are fitted on, at most: those whose ids have the
#: smallest hashes.
FITTED_ROWS = 20_000
TREES = 150
TREE_ROWS = 256
#: A good document rejected counts as much as so many bad ones kept.
GOOD_WEIGHT = 4
LEAST_WORDS = 50
#: Percentage of words in repeated three-word windows beyond which a document fails.
MOST_REPEATED = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA_COUNTS = ["n_lines", "n_distinct_words", "n_digits", "n_capitals", "n_stops"]
_COUNTED = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_stops": b".,;:!?",
}


def _in_text(keys: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """The keys made different for each text."""
    return mix(keys + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_counts(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS and EXTRA_COUNTS of each text."""
    n = len(offsets) - 1
    start, end, first = words(raw, offsets)
    prefix = prefix_hash(raw)
    out = {"n_words": np.diff(first)}
    later = np.flatnonzero((raw & 0xC0) == 0x80)  # bytes that go on with a code point
    in_words = np.concatenate([[0], np.cumsum(end - start)])
    out["word_chars"] = np.diff(in_words[first]) - np.diff(np.searchsorted(later, offsets))
    for name, symbols in _COUNTED.items():
        table = np.zeros(256, bool)
        table[list(symbols)] = True
        out[name] = np.diff(np.searchsorted(np.flatnonzero(table[raw]), offsets))

    text_of = np.repeat(np.arange(n), np.diff(first))
    hashes = span_hash(prefix, start, end)
    own = _in_text(hashes, text_of)
    again = _repeated(own)
    distinct = np.bincount(text_of[~again], minlength=n)
    if again.any():
        _, at = np.unique(own[again], return_index=True)
        distinct += np.bincount(text_of[again][at], minlength=n)
    out["n_distinct_words"] = distinct
    covered = np.zeros(len(start) + 2, bool)
    if len(start) > 2:
        inside = text_of[2:] == text_of[:-2]
        at = np.flatnonzero(inside)
        at = at[_repeated(_in_text(window_hash(hashes, 3)[at], text_of[at]))]
        for i in range(3):
            covered[at + i] = True
    out["n_repeat_words"] = np.bincount(text_of[covered[: len(start)]], minlength=n)

    # lines: from a text's start or a line feed to the next line feed or the text's end
    feeds = np.flatnonzero(raw == 10)
    lines_before = np.searchsorted(feeds, offsets)
    text_of_feed = np.repeat(np.arange(n), np.diff(lines_before))
    starts = np.concatenate([offsets[:-1], feeds + 1])
    ends = np.concatenate([offsets[1:], feeds])
    owner = np.concatenate([np.arange(n), text_of_feed])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    # each line ends where the next of its text begins, less the line feed
    ends = np.where(np.append(owner[1:] == owner[:-1], False), np.append(starts[1:], 0) - 1, offsets[1:][owner])
    worded = np.searchsorted(start, ends) > np.searchsorted(start, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    out["n_lines"] = np.bincount(owner, minlength=n)
    keys = _in_text(span_hash(prefix, starts, ends), owner)
    _, firsts = np.unique(keys, return_index=True)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(owner[firsts], minlength=n)
    return out


def rule_counts(docs: DataFrame) -> DataFrame:
    """doc_id with COUNTS and EXTRA_COUNTS of every whole text."""
    names = [*COUNTS, *EXTRA_COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = utf8(batch["text"])
            for a, b in blocks(offsets):
                counts = text_counts(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                columns = [batch["doc_id"][a:b], *(pa.array(counts[n].astype(np.int64)) for n in names)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *names])

    return documents(docs).mapInArrow(count, "doc_id long, " + ", ".join(f"{n} long" for n in names))


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """Ratios that describe a text whatever its length, one row for each."""
    c = {n: counts[n].to_numpy(float) for n in counts.columns}
    n_words, chars, lines = (np.maximum(c[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            chars / n_words, np.sqrt(c["n_symbols"] / chars), np.sqrt(c["n_dup_lines"] / lines), np.sqrt(c["n_repeat_words"] / n_words),
            c["n_distinct_words"] / n_words ** 0.9, np.sqrt(c["n_digits"] / chars), np.sqrt(c["n_capitals"] / chars), np.sqrt(c["n_stops"] / chars),
        ]
    )


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree of n rows ends."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays: for each node the column and value it splits at, its left child, and its depth.

    Splits are drawn from the whole range that any document showed, not only from that of the rows the
    tree grows on.  So a document is isolated early where those rows have nothing alike.
    """

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    @classmethod
    def grow(cls, x: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(x))
        most = int(np.ceil(np.log2(max(size, 2)))) + 2
        trees = []
        for _ in range(TREES):
            nodes = [[-1, 0.0, 0, 0.0]]
            waiting = [(0, x[rng.choice(len(x), size, replace=False)], low, high, 0)]
            while waiting:
                at, rows, lower, upper, depth = waiting.pop()
                if depth >= most or not len(rows):
                    nodes[at][3] = depth + float(_expected_depth(np.array(len(rows))))
                    continue
                column = int(rng.integers(x.shape[1]))
                value = float(rng.uniform(lower[column], upper[column]))
                nodes[at][:3] = [column, value, len(nodes)]
                left = rows[:, column] <= value
                cut = np.arange(x.shape[1]) == column
                waiting.append((len(nodes), rows[left], lower, np.where(cut, value, upper), depth + 1))
                waiting.append((len(nodes) + 1, rows[~left], np.where(cut, value, lower), upper, depth + 1))
                nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
            column, value, child, depth = zip(*nodes, strict=True)
            trees.append((np.array(column), np.array(value), np.array(child), np.array(depth)))
        return cls(trees, size)

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; the higher, the odder."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for column, value, child, depth in self.trees:
            at = np.zeros(len(x), np.int64)
            while (inner := column[at] >= 0).any():
                i = rows[inner]
                at[i] = child[at[i]] + (x[i, column[at[i]]] > value[at[i]])
            total += depth[at]
        return 2.0 ** (-total / len(self.trees) / max(float(_expected_depth(np.array(self.rows))), 1e-9))


def best_limit(scores: np.ndarray, good: np.ndarray) -> float:
    """The score above which rejecting documents does the most good; infinity if none does."""
    order = np.argsort(-scores, kind="stable")
    gain = np.cumsum(np.where(good[order], -GOOD_WEIGHT, 1))
    last = np.append(scores[order][1:] < scores[order][:-1], True)  # equal scores are judged alike
    gain = np.where(last, gain, -1)
    best = int(gain.argmax()) if len(gain) else 0
    if not len(gain) or gain[best] <= 0:
        return float("inf")
    below = scores[order][best + 1] if best + 1 < len(scores) else scores[order][best]
    return float((scores[order][best] + below) / 2) if below < scores[order][best] else float(np.nextafter(below, -1))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which documents to keep, with the counts the rules look at.

    `labels` has doc_id and quality (1 good, 0 bad); other values and unlabelled documents aren't
    fitted on.  Returns doc_id, COUNTS, base_failed, score (the forest's) and kept.  A null or empty
    text fails.  Without good labelled documents only the fixed limits count.  Rows without an id
    are left out; repeated rows are each judged.
    """
    counts = keep(rule_counts(docs).withColumn("base_failed", base_failed()), "rule-counts")
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("quality in (0, 1)")
    fitted = (
        counts.where("not base_failed").join(labelled, "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS, "quality").limit(FITTED_ROWS).toPandas()
    )
    good = fitted["quality"].to_numpy() == 1
    if not good.any():
        return counts.select("doc_id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("score"), (~F.col("base_failed")).alias("kept"))
    names = [*COUNTS, *EXTRA_COUNTS]
    x = statistics(fitted[names])
    # the limit is set on scores of rows the trees may have seen; each tree sees only a few hundred
    forest = IsolationForest.grow(x[good], x.min(0), x.max(0))
    limit = best_limit(forest.score(x), good)

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(statistics(rows)))

    scored = counts.withColumn("score", score(F.struct(*names)))
    return scored.select("doc_id", *COUNTS, "base_failed", "score", (~F.col("base_failed") & (F.col("score") <= limit)).alias("kept"))
