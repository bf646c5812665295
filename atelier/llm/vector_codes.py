"""Vectors compressed to one byte a part: the number of the nearest entry in the part's codebook.

Codebooks are refined in rounds of assigning every part to its nearest entry and moving the entries
to their parts' means.  Most parts keep their entry from one round to the next, and bounds tell which:

- For each part a row remembers how far the second nearest entry was when all entries were last
  looked at, and in which round that was.
- The codebooks of all rounds are kept.  How far an entry has moved since a bound's round is the
  length of the sum of its moves, that is, its true displacement between the two codebooks.  That is
  never more, and mostly less, than the sum of the lengths of its moves.
- A part whose entry is nearer than the bound less the largest displacement of any other entry keeps
  it.  Only the others are compared with all entries again.

All figures are whole numbers; bounds are rounded so that an equal distance is always looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared import keep
from atelier.llm.vectors import matrix, whole_vectors

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Sums over up to so many labels are sent to all executors; more are joined by shuffling.
BROADCAST_LABELS = 100_000

_STATE = "vec_id long, label long, vector array<long>, codes binary, seen binary, bounds binary, error long"
#: Bounds are lengths worked out in floating point; this much of them covers the rounding.
_SLACK = 1e-6


def nearest(x: np.ndarray, history: list[np.ndarray], code: np.ndarray, seen: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Bring one part's codes up to date with the last codebook; returns the squared distances.

    `x` holds the part of each vector.  `code`, `seen` (the round of the bound) and `bound` (distance
    to the second nearest entry in that round, less than 0 for none) are changed in place.
    """
    book = history[-1]
    own = ((x - book[code]) ** 2).sum(1)
    # per round: how far each entry is from where it was, and the largest of these but the entry's own
    others = np.zeros((len(history), len(book)))
    for then, old in enumerate(history):
        moved = np.sqrt(((book - old) ** 2).sum(1))
        order = np.argsort(moved)
        others[then] = moved[order[-1]]
        others[then, order[-1]] = moved[order[-2]] if len(book) > 1 else 0
    safe = np.sqrt(own) * (1 + _SLACK) < bound * (1 - _SLACK) - others[seen, code] * (1 + _SLACK)
    again = np.flatnonzero(~safe)
    if len(again):
        y = x[again]
        distance = (y**2).sum(1)[:, None] - 2 * (y @ book.T) + (book**2).sum(1)
        best = distance.argmin(1)  # the lowest of equally near ones
        own[again] = distance[np.arange(len(y)), best]
        code[again], seen[again] = best, len(history) - 1
        if len(book) > 1:
            bound[again] = np.sqrt(np.partition(distance, 1, axis=1)[:, 1])
        else:
            bound[again] = np.inf
    return own


def assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The rows with codes, bounds and errors for the last codebooks; each is parts x entries x width."""
    parts = len(history[0])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, x = batch.num_rows, matrix(batch["vector"])
            if not n:
                continue
            code, seen, bound = (
                np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(n, parts).copy()
                for name, kind in (("codes", np.uint8), ("seen", np.uint8), ("bounds", np.float32))
            )
            error = np.zeros(n, np.int64)
            for p, piece in enumerate(np.split(x, parts, axis=1)):
                columns = code[:, p].copy(), seen[:, p].copy(), bound[:, p].copy()
                error += nearest(piece, [books[p] for books in history], *columns)
                code[:, p], seen[:, p], bound[:, p] = columns
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (code, seen, bound)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], *packed, pa.array(error)], names=names
            )

    names = ["vec_id", "label", "vector", "codes", "seen", "bounds", "error"]
    return state.mapInArrow(assign, _STATE)


def means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of their parts, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["vector"]).reshape(batch.num_rows, parts, width)
                code = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                for p in range(parts):
                    np.add.at(total[p, :, :width], code[:, p], x[:, p])
                    total[p, :, width] += np.bincount(code[:, p], minlength=entries)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

    sums = state.select("vector", "codes").mapInArrow(add, "place long, total long")
    # at most one row for each component of each entry
    found = sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {row["place"]: int(row["total"]) for row in found}
    out = books.copy()
    for slot in range(parts * entries):
        n = total.get(slot * (width + 1) + width, 0)
        if n:
            out[slot // entries, slot % entries] = [total.get(slot * (width + 1) + i, 0) // n for i in range(width)]
    return out


def compressed(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of whole vectors (see `whole_vectors`) and the codebooks, parts x entries x width.

    Codebooks start as the parts of the `entries` (at most 256) vectors with the smallest vec_id, or of
    all if there are fewer.  Returns vec_id, label, codes (a byte for each part) and error, the squared
    distances summed over the parts.  The vectors' length must be a multiple of `parts`.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return vectors.selectExpr("vec_id", "label", "binary('') AS codes", "0L AS error"), np.zeros((parts, 0, 0), np.int64)
    start = matrix(pa.array([row["vector"] for row in first], pa.list_(pa.int64())))
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} can't be cut into {parts} equal parts")
    history = [start.reshape(len(start), parts, -1).swapaxes(0, 1)]
    none = np.full(parts, -1, np.float32).tobytes()
    state = vectors.select(
        "*", F.lit(bytes(parts)).alias("codes"), F.lit(bytes(parts)).alias("seen"), F.lit(none).alias("bounds")
    )
    for turn in range(rounds):
        state = keep(assigned(state, history), f"codes-{turn}")
        history.append(means(state, history[-1]))
    state = keep(assigned(state, history).select("vec_id", "label", "codes", "error"), "codes")
    return state, history[-1]


def compress(embeddings: DataFrame) -> DataFrame:
    """Per vector: vec_id, code (hexadecimal), error, label_error and codebooks_sha256.

    Rows whose vector is missing or holds a null or non-finite component are left out.  label_error is
    the error summed over the rows of the same label, where missing labels count as one.
    """
    codes, books = compressed(whole_vectors(embeddings))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = keep(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    by_label = by_label.withColumnRenamed("label", "_label")
    joined = codes.join(
        F.broadcast(by_label) if by_label.count() <= BROADCAST_LABELS else by_label, F.col("label").eqNullSafe(F.col("_label"))
    )
    return joined.select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
