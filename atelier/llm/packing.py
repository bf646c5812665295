"""Packing documents' token ids into training sequences of a fixed length, with little padding.

Documents are packed by *best-two-fit*: a sequence takes the longest piece left, is filled
greedily with the longest pieces that still fit, and then gives up its smallest piece if two
others fill the widened gap better.

Only lengths matter to this choice, so it is made once for all pieces of the same length: the
number of pieces of each length (at most `capacity` numbers) gives a list of fillings and how
often each is used.  Every piece then finds its place from its rank among the pieces of its
length, without any task seeing more than its share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.shared import documents, keep
from atelier.llm.tokens import encoded

#: Ends each document.
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and an end id, cut every `capacity` ids.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, `with_ids`, the ids as
    little-endian unsigned 32-bit integers.  A null or empty text is one piece with the end id.
    Rows that repeat an id are documents of their own; rows without an id are left out.
    """
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents_ids = encoded(batches, tokenizer, drops_space=True)
        while group := list(islice(documents_ids, 256)):
            rows: list[tuple] = []
            for doc_id, ids in group:
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents(docs).mapInArrow(cut, schema)


def fillings(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence and in how many sequences, for `counts[n]` pieces of length n."""
    left = counts.astype(np.int64).copy()
    sizes = np.arange(capacity + 1)
    out = []

    def best_pair(room: int, more_than: int) -> tuple[int, int] | None:
        """Two lengths left that fill the room best, if they fill more than `more_than` of it."""
        if room < 2:
            return None
        larger = np.flatnonzero(left[: room + 1])
        if not len(larger):
            return None
        longest = np.maximum.accumulate(np.where(left[: room + 1] > 0, sizes[: room + 1], 0))
        partner = longest[room - larger]
        alone = (partner == larger) & (left[larger] < 2)
        partner[alone] = longest[np.maximum(larger[alone] - 1, 0)]
        total = np.where(partner > 0, larger + partner, 0)
        best = int(total.argmax())
        return (int(larger[best]), int(partner[best])) if total[best] > more_than else None

    while left.any():
        chosen: list[int] = []
        room = capacity
        while room > 0 and len(fits := np.flatnonzero(left[: room + 1])):
            chosen.append(int(fits[-1]))
            left[fits[-1]] -= 1
            room -= int(fits[-1])
        if len(chosen) > 1 and room and (pair := best_pair(room + chosen[-1], chosen[-1])):
            left[chosen.pop()] += 1
            for size in pair:
                chosen.append(size)
                left[size] -= 1
        used, times = np.unique(chosen, return_counts=True)
        more = int((left[used] // times).min())  # the same filling again, as long as its lengths last
        left[used] -= more * times
        out.append((chosen, more + 1))
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place rows with a `length` of 1 to `capacity` into sequences.

    Adds sequence_id and offset: the rows of a sequence lie there without gaps, from 0.  Existing
    columns of these names are replaced.  Rows of no or an impossible length are an error.
    """
    pieces = pieces.drop("sequence_id", "offset", "_part", "_row")
    kept = keep(
        pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "packing"
    )
    by_part = kept.groupBy("length", "_part").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = keep(by_part.withColumn("_first", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing-ranks")

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in first.groupBy("length").agg(F.sum("count")).collect():  # a row for each length
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"{n} pieces have the length {length}; 1 to {capacity} fit")
        counts[length] = n
    slots, sequence = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for chosen, times in fillings(counts, capacity):
        offset = 0
        for size in chosen:
            slots.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    slots.sort()
    size, rank, start, offset = np.array(slots, np.int64).reshape(-1, 4).T.copy()
    size_at = np.searchsorted(size, np.arange(capacity + 2))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        wanted, at = nth.to_numpy(np.int64), np.zeros(len(nth), np.int64)
        lengths = length.to_numpy(np.int64)
        for n in np.unique(lengths):
            rows = lengths == n
            low, high = size_at[n], size_at[n + 1]
            at[rows] = low + np.searchsorted(rank[low:high], wanted[rows], "right") - 1
        return pd.DataFrame({"sequence_id": start[at] + wanted - rank[at], "offset": offset[at]})

    among = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = kept.join(first.drop("count"), ["length", "_part"]).withColumn("_rank", F.col("_first") + among)
    ranked = ranked.withColumn("_place", place("length", "_rank"))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")
