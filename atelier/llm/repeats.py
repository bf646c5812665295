"""Removing passages that stand elsewhere already: every repeated string of `LENGTH` bytes.

Suffixes are sorted only as far as their first `LENGTH` bytes, by passes from a coarse digit to finer
ones, and only suffixes that still share a group with others go on to the next pass.  Suffixes in one
group after the last pass begin with the same `LENGTH` bytes, which is all that matters here.

1. The first digit of a suffix is the smallest hash of any `PROBE` bytes among its first `LENGTH`.
   Neighbouring suffixes mostly share it, so a run of them travels as one row.
2. The second is the hash of all bytes that a run covers.  Equal runs repeat each other as a whole.
3. Only runs that agree in the first digit and not in the second are resolved suffix by suffix.

Every task first sorts what it has by itself.  It passes on one row for each distinct run or suffix,
so a passage in a third of all documents adds little more than one row for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared import documents, keep
from atelier.llm.text import blocks, mix, powers, prefix_hash, span_hash, utf8

LENGTH = 100
#: Shorter strings whose hashes are the first digit; LENGTH - PROBE + 1 must be a power of two.
PROBE = 37
#: Text bytes whose runs one sorting task takes.
BUCKET_BYTES = 24_000_000
#: Largest table of spans that is sent to all executors; a larger one is joined by shuffling.
BROADCAST_BYTES = 48_000_000

_RUN = np.dtype([("digit", "<u8"), ("whole", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4")])
_SUFFIX = np.dtype([("whole", "<u8"), ("doc", "<i8"), ("start", "<u4")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("count", "<u4")])
_RUNS, _SUFFIXES, _REMOVED, _OPEN = range(4)
_PACKED = "kind int, bucket int, rows binary"


def suffix_runs(raw: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Runs of neighbouring suffixes with the same first digit at the same place."""
    n = len(raw) - PROBE + 1
    if len(raw) < LENGTH:
        return np.zeros(0, _RUN)
    prefix = prefix_hash(raw)
    probes = mix((prefix[PROBE:] - prefix[:n]) * powers(len(raw))[1][:n])
    # the smallest hash's upper half decides, then the earlier place
    least = (probes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    step = 1
    while step < LENGTH - PROBE + 1:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.append(True, place[1:] != place[:-1])
    # suffixes shorter than LENGTH are left out: the last ones of each text
    edge[offsets[:-1][offsets[:-1] < len(place)]] = True
    short = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    edge[short[short < len(place)]] = True
    start = np.flatnonzero(edge)
    end = np.append(start[1:], len(place))
    doc = np.searchsorted(offsets, start, "right") - 1
    whole = start + LENGTH <= offsets[doc + 1]
    start, end, doc = start[whole], end[whole], doc[whole]
    out = np.zeros(len(start), _RUN)
    out["digit"], out["whole"] = probes[place[start]], span_hash(prefix, start, end + LENGTH - 1)
    out["doc"], out["start"], out["count"] = doc_ids[doc], start - offsets[doc], end - start
    return out


def _later(rows: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Rows that stand behind another of their group; `new` marks the groups' first rows."""
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return ~new & ((rows["doc"] != rows["doc"][first]) | (rows["start"] != rows["start"][first]))


def _spans(rows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows), _SPAN)
    out["doc"], out["start"] = rows["doc"], rows["start"]
    out["count"] = rows["count"] if "count" in rows.dtype.names else 1
    return out


def sort_runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that repeat an earlier one, runs to be resolved suffix by suffix, and runs to pass on.

    Of runs known to need resolving two are passed on, with a count of 0, so that others learn of it.
    """
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["whole"], rows["digit"]))]
    if not len(rows):
        return _spans(rows), _spans(rows), rows
    digit = np.append(True, rows["digit"][1:] != rows["digit"][:-1])
    whole = digit | np.append(True, rows["whole"][1:] != rows["whole"][:-1])
    group = np.cumsum(digit) - 1
    mixed = (np.bincount(group[whole]) > 1)[group]
    seen = rows["count"] == 0
    later = _later(rows, whole)
    rank = np.cumsum(whole) - np.cumsum(whole)[np.flatnonzero(digit)][group]
    told = rows[whole & mixed & (rank < 2)]
    told["count"] = 0
    return _spans(rows[later & ~seen]), _spans(rows[whole & mixed & ~seen]), np.concatenate([rows[whole & ~mixed], told])


def sort_suffixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that repeat an earlier one, and the first of each group."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["whole"]))]
    new = np.append(True, rows["whole"][1:] != rows["whole"][:-1])[: len(rows)]
    return joined(_spans(rows[_later(rows, new)])), rows[new]


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans of suffixes with those that touch or overlap made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    end = spans["start"].astype(np.int64) + spans["count"]
    doc = np.cumsum(np.append(False, spans["doc"][1:] != spans["doc"][:-1]))
    reach = np.maximum.accumulate(end + (doc << 33)) - (doc << 33)  # furthest end so far in the document
    new = np.append(True, (doc[1:] != doc[:-1]) | (spans["start"][1:] > reach[:-1]))
    out = spans[new]
    out["count"] = reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)] - out["start"]
    return out


def _packed(parts: list[tuple[int, np.ndarray, str]], buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """Rows dealt to buckets by a column, as (kind, bucket, rows)."""
    for kind, rows, by in parts:
        bucket = (mix(rows[by].astype(np.uint64)) >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        rows, cuts = rows[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i in range(buckets):
            if cuts[i] < cuts[i + 1]:
                yield kind, i, rows[cuts[i] : cuts[i + 1]].tobytes()


def _table(rows: Iterator[tuple[int, int, bytes]]) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=["kind", "bucket", "rows"])


def _regroup(df: DataFrame, buckets: int) -> DataFrame:
    """Sort what was dealt to each bucket; returns the spans found, dealt by document."""

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        kind, raw = int(group["kind"].iloc[0]), b"".join(group["rows"])
        if kind == _RUNS:
            removed, unresolved, _ = sort_runs(np.frombuffer(raw, _RUN))
            return _table(_packed([(_REMOVED, removed, "doc"), (_OPEN, unresolved, "doc")], buckets))
        if kind == _SUFFIXES:
            return _table(_packed([(_REMOVED, sort_suffixes(np.frombuffer(raw, _SUFFIX))[0], "doc")], buckets))
        return group[["kind", "bucket", "rows"]]

    return df.groupBy("kind", "bucket").applyInPandas(sort, _PACKED)


def _by_document(packed: DataFrame) -> DataFrame:
    """doc_id and its spans, joined, one row for each document that has any."""

    def collect(group: pd.DataFrame) -> pd.DataFrame:
        spans = joined(np.frombuffer(b"".join(group["rows"]), _SPAN))
        cuts = np.append(np.flatnonzero(np.append(True, spans["doc"][1:] != spans["doc"][:-1])), len(spans))
        rows = [spans[["start", "count"]][a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pd.DataFrame({"doc_id": spans["doc"][cuts[:-1]], "spans": [np.array(r, "<u4").tobytes() for r in rows]})

    return keep(packed.groupBy("bucket").applyInPandas(collect, "doc_id long, spans binary"), "document-spans")


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    size = spans.agg(F.coalesce(F.sum(F.octet_length("spans") + 40), F.lit(0))).first()[0]
    return docs.join(F.broadcast(spans) if size <= BROADCAST_BYTES else spans, "doc_id", how)


def _map(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[tuple[int, int, bytes]]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in work(batch):
                kind, bucket, rows = row
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind], pa.int32()), pa.array([bucket], pa.int32()), pa.array([rows], pa.binary())], names=["kind", "bucket", "rows"]
                )

    return df.mapInArrow(run, _PACKED)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the suffixes (start and count, unsigned 32-bit) whose first LENGTH bytes occur earlier.

    `docs` has doc_id and text.  Earlier means in a document of a smaller id, or before in the same one.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(total // BUCKET_BYTES) + 1

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        raw, offsets = utf8(batch["text"])
        ids = batch["doc_id"].to_numpy()
        parts = [suffix_runs(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ids[a:b]) for a, b in blocks(offsets)]
        if parts:
            removed, unresolved, rest = sort_runs(np.concatenate(parts))
            yield from _packed([(_RUNS, rest, "digit"), (_REMOVED, joined(removed), "doc"), (_OPEN, unresolved, "doc")], buckets)

    def suffixes(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        raw, offsets = utf8(batch["text"])
        parts = []
        for a, b in blocks(offsets):
            prefix = prefix_hash(raw[offsets[a] : offsets[b]])
            for i in range(a, b):
                spans = np.frombuffer(batch["spans"][i].as_py(), "<u4").reshape(-1, 2).astype(np.int64)
                start = np.repeat(spans[:, 0] - np.cumsum(spans[:, 1]) + spans[:, 1], spans[:, 1]) + np.arange(spans[:, 1].sum())
                at = start[start + LENGTH <= offsets[i + 1] - offsets[i]] + offsets[i] - offsets[a]
                rows = np.zeros(len(at), _SUFFIX)
                rows["whole"] = span_hash(prefix, at, at + LENGTH)
                rows["doc"], rows["start"] = batch["doc_id"][i].as_py(), at - offsets[i] + offsets[a]
                parts.append(rows)
        if parts:
            removed, rest = sort_suffixes(np.concatenate(parts))
            yield from _packed([(_SUFFIXES, rest, "whole"), (_REMOVED, removed, "doc")], buckets)

    coarse = keep(_regroup(_map(docs, runs), buckets), "sorted-runs")
    unresolved = _by_document(coarse.where(F.col("kind") == _OPEN))
    fine = keep(_regroup(_map(_with_spans(docs, unresolved, "inner"), suffixes), buckets), "sorted-suffixes")
    return _by_document(coarse.where(F.col("kind") == _REMOVED).unionByName(fine))


def _kept(text: bytes, spans: bytes | None) -> tuple[bytes, int]:
    """The text without the repeated strings, and the number of gaps this leaves."""
    if not spans:
        return text, 0
    found = np.frombuffer(spans, "<u4").reshape(-1, 2).astype(np.int64)
    start, end = found[:, 0], np.minimum(found[:, 0] + found[:, 1] + LENGTH - 1, len(text))
    new = np.append(True, start[1:] > end[:-1])
    start, end = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
    parts = zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)
    return b"".join(text[a:b] for a, b in parts), len(start)


def describe_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (gaps) and kept_sha256 of the bytes left.

    Texts are UTF-8 bytes; a null text is empty.  Texts under LENGTH bytes stay whole.  Rows that
    repeat an id and its text count as one document and share its result; rows without an id are left out.
    """
    texts = documents(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"].to_pylist(), strict=True):
                whole = text.as_buffer().to_pybytes()
                kept, gaps = _kept(whole, spans)
                rows.append((doc_id, len(whole), len(whole) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_spans(texts, repeated_spans(texts), "left").mapInArrow(describe, schema)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with repeated strings cut from `text`; all other columns stay.

    Where a cut goes through a character, the whole character goes.  A null text stays null.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _kept(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(text, spans, strict=True)])

    spans = repeated_spans(documents(docs)).select(F.col("doc_id"), F.col("spans").alias("_spans"))
    size = spans.agg(F.coalesce(F.sum(F.octet_length("_spans") + 40), F.lit(0))).first()[0]
    rows = docs.join(F.broadcast(spans) if size <= BROADCAST_BYTES else spans, "doc_id", "left")
    return rows.withColumn("text", cut("text", "_spans")).select(docs.columns)
