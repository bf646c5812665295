"""Token ids, files and packing: exact against whole-text encoding, and tight."""

import io
import os
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm.packing import fillings, pack, token_pieces
from atelier.llm.token_files import BLOCK_IDS, pack_block, read_file, token_table, unpack_block, write_file
from atelier.llm.tokens import TextEncoder

ODD = [
    None, "", " ", "  a", "a  b", "a\n\nb", "a \n b", "a\nb\n", "\0a b", "a\x1c b", "a  b", "x y", "é ́a", "a\t b", "\1a", "\x0b",
    "it's  3.5 \n\n\n x", "x\r\ny", "<|endoftext|> a <|endoftext|>", "word " * 5000, "ÅB  Ǆ ß", "日本語 テキスト",
]


@lru_cache
def plain(path):
    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return t


def whole(path, text):
    return [*plain(path).encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(("name", "drops_space"), [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_pieces_give_the_whole_texts_ids(spark, tiny_dir, tokenizer_dir, name, drops_space):
    path = os.path.join(tokenizer_dir, name)
    encoder = TextEncoder(path, drops_space)
    texts = [r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()] + ODD
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == whole(path, text)[:-1], repr(text)[:80]


def test_letters_that_normalise_to_a_letter_and_a_mark(tokenizer_dir):
    """Punctuation after any letter, alone and in a word."""
    letters = [c for c in map(chr, range(0x80, 0x30000)) if c.isalpha() and (len(unicodedata.normalize("NFC", c.lower())) > 1 or ord(c) % 97 == 0)]
    assert "\u0130" in letters and "\u095c" in letters and "\ufb2a" in letters
    for name, drops_space in [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]:
        path = os.path.join(tokenizer_dir, name)
        encoder = TextEncoder(path, drops_space)
        for text in [f"{c}. a{c}, {c}b{c}!" for c in letters]:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(path, text)[:-1], ascii(text)


@pytest.mark.parametrize("ids", [[5], [7] * 9, list(range(100)), [0, 2**32 - 1] * 50, [2**32 - 1], [3] * 99 + [50_000]])
def test_blocks(ids):
    block = np.array(ids, "<u4")
    assert unpack_block(pack_block(block), len(ids)).tolist() == ids


def test_files():
    rng = np.random.default_rng(1)
    docs = [(i - 3, rng.zipf(1.3, n).astype("<u4")) for i, n in enumerate([1, 0, 5, BLOCK_IDS, 3 * BLOCK_IDS + 1, 40 * BLOCK_IDS, 2])]
    out = io.BytesIO()
    assert write_file(out, ((i, ids.tobytes()) for i, ids in docs)) == (7, sum(len(d) for _, d in docs))
    back = list(read_file(pa.PythonFile(io.BytesIO(out.getvalue()), "r")))
    assert [(i, d.tolist()) for i, d in back] == [(i, d.tolist()) for i, d in docs]


def test_token_table(corpus, tokenizer_dir):
    path, start = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 0
    rows = token_table(corpus(ODD).repartition(5).withColumn("start", F.lit("mine")), path).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(10, 10 + len(ODD)))
    for row, text in zip(rows, ODD, strict=True):
        ids = whole(path, text)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert token_table(corpus([]), path).collect() == []


def packed_rightly(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_documents(spark, small_dir, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({"length": F.lit("x"), "offset": F.lit(1)})
    rows = pack(token_pieces(docs, path, 2048), 2048).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    for doc in docs.collect():
        ids, pieces = whole(path, doc.text), sorted(by_doc.pop(doc.doc_id), key=lambda r: r.piece)
        cuts = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        assert [(p.piece, p.start, p.length, p.ids_crc32) for p in pieces] == [(i, 2048 * i, len(c), crc(c)) for i, c in enumerate(cuts)]
    assert not by_doc
    assert packed_rightly(rows, 2048) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_fillings_use_every_piece_once():
    rng = np.random.default_rng(4)
    counts = np.concatenate([[0], rng.integers(0, 50, 100)])
    used = np.zeros(101, np.int64)
    for chosen, times in fillings(counts, 100):
        assert sum(chosen) <= 100
        np.add.at(used, chosen, times)
    assert used.tolist() == counts.tolist()
    # the pair 4, 3 fills the room of the greedy choice 5 better
    assert fillings(np.bincount([11, 5, 4, 3], minlength=19), 18)[0] == ([11, 3, 4], 1)


def test_odd_lengths(spark):
    sizes = spark.createDataFrame([(7,)] * 1000 + [(1,)] * 3, "length int")
    assert packed_rightly(pack(sizes, 10).collect(), 10) == 1000
    assert pack(sizes.limit(0), 10).collect() == []
    with pytest.raises(ValueError, match="pieces have the length"):
        pack(spark.createDataFrame([(11,)], "length int"), 10)
