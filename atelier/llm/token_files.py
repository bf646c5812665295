"""Token ids in binary files: patched frame-of-reference blocks with an index.

A file holds, one after another, blocks of up to `BLOCK_IDS` ids and then a footer.

- Block: the smallest id (4 bytes), the bit width (1), the number of exceptions (2), the ids
  less the smallest one, packed at that width, and the exceptions: positions (2 bytes each),
  then differences (4 bytes each).  The width is what `FITTING_SHARE` of the differences need.
- Footer: the documents' ids and numbers of ids (8 bytes each), the blocks' starts and numbers of
  ids (8 bytes each), the numbers of documents and blocks (8 bytes each) and `MAGIC`.

All numbers are little-endian.  Any block can be read alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from atelier.llm.shared import documents, located, new_folder
from atelier.llm.tokens import encoded

BLOCK_IDS = 8192
FITTING_SHARE = 0.97
MAGIC = b"TOKENPF1"
#: Ends each document.
END_ID = 0


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    width = int(np.partition(rest, k := int(FITTING_SHARE * (len(rest) - 1)))[k]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    values = rest[odd]
    rest[odd] = 0
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = low.to_bytes(4, "little") + bytes([width]) + len(odd).to_bytes(2, "little")
    return head + np.packbits(bits, bitorder="little").tobytes() + odd.astype("<u2").tobytes() + values.tobytes()


def unpack_block(raw: bytes, n: int) -> np.ndarray:
    low, width, odd = int.from_bytes(raw[:4], "little"), raw[4], int.from_bytes(raw[5:7], "little")
    end = 7 + (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(raw[7:end], np.uint8), count=n * width, bitorder="little").reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel().copy()
    ids[np.frombuffer(raw, "<u2", odd, end)] = np.frombuffer(raw, "<u4", odd, end + 2 * odd)
    return ids + np.uint32(low)


def write_file(out: BinaryIO, docs: Iterator[tuple[int, bytes]]) -> tuple[int, int]:
    """Write documents (id, ids as bytes) in the order given; returns numbers of documents and ids."""
    starts, sizes, doc_ids, lengths = [], [], [], []
    waiting, held, at = [], 0, 0

    def flush(everything: bool) -> None:
        nonlocal waiting, held, at
        ids = np.frombuffer(b"".join(waiting), "<u4")
        full = len(ids) if everything else len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, full, BLOCK_IDS):
            block = pack_block(ids[i : min(full, i + BLOCK_IDS)])
            starts.append(at)
            sizes.append(min(full, i + BLOCK_IDS) - i)
            at += out.write(block)
        waiting = [ids[full:].tobytes()]
        held = len(ids) - full

    for doc_id, ids in docs:
        doc_ids.append(doc_id)
        lengths.append(len(ids) // 4)
        waiting.append(ids)
        held += len(ids) // 4
        if held >= 16 * BLOCK_IDS:
            flush(everything=False)
    flush(everything=True)
    for numbers in (doc_ids, lengths, starts, sizes, [len(doc_ids), len(starts)]):
        out.write(np.array(numbers, "<i8").tobytes())
    out.write(MAGIC)
    return len(doc_ids), sum(lengths)


def read_file(source: pa.NativeFile) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of a file in order, a few blocks in memory at a time."""
    size = source.size()
    tail = source.read_at(24, size - 24)
    if tail[16:] != MAGIC:
        raise ValueError("not a complete token file")
    n_docs, n_blocks = np.frombuffer(tail, "<i8", 2).tolist()
    footer = size - 24 - 16 * (n_docs + n_blocks)
    numbers = np.frombuffer(source.read_at(size - 24 - footer, footer), "<i8")
    doc_ids, lengths = numbers[:n_docs].tolist(), numbers[n_docs : 2 * n_docs].tolist()
    starts = [*numbers[2 * n_docs : 2 * n_docs + n_blocks].tolist(), footer]
    sizes = numbers[2 * n_docs + n_blocks :].tolist()
    have, block = np.zeros(0, "<u4"), 0
    for doc_id, length in zip(doc_ids, lengths, strict=True):
        parts, missing = [], length
        while missing:
            if not len(have):
                have = unpack_block(source.read_at(starts[block + 1] - starts[block], starts[block]), sizes[block])
                block += 1
            parts.append(have[:missing])
            have, missing = have[missing:], missing - len(parts[-1])
        yield doc_id, np.concatenate(parts) if parts else have[:0]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> list[tuple[str, int]]:
    """Encode whole texts into files under `folder`; returns the files and their numbers of ids.

    The files, and the documents in them, are in ascending order of doc_id.  Rows with one id
    stand together.  A null or empty text has the end id alone; rows without an id are left out.
    A task that is run again writes a new file, and only the files returned belong to the result.
    """
    end = END_ID.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rows = ((doc_id, ids + end) for doc_id, ids in encoded(batches, tokenizer, drops_space=False))
        first = next(rows, None)
        if first is None:
            return
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.bin"
        store, inner = located(path)

        def again() -> Iterator[tuple[int, bytes]]:
            yield first
            yield from rows

        with store.open_output_stream(inner, compression=None) as out:
            _, n = write_file(out, again())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [n]})

    ordered = documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part long, path string, n_ids long").collect()  # a row for each file
    return [(f.path, f.n_ids) for f in sorted(files)]


def read_tokens(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Per document in the files: doc_id, start (ids before it), n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, inner = located(path)
                rows = []
                with store.open_input_file(inner) as source:
                    for doc_id, ids in read_file(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    schema = ", ".join(f"{n} long" for n in names)
    if not files:
        return spark.createDataFrame([], schema)
    starts = np.cumsum([0, *(n for _, n in files)]).tolist()
    listed = spark.createDataFrame([(p, s) for (p, _), s in zip(files, starts, strict=False)], "path string, start long")
    return listed.repartition(len(files)).mapInArrow(read, schema)


def token_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents' ids to files in the shared folder and describe them as read back."""
    spark = docs.sparkSession
    return read_tokens(spark, write_tokens(docs, tokenizer, new_folder(spark, "tokens")))
