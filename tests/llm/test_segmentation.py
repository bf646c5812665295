"""Segmentations against a list of all ways to cut a text, and exact round trips."""

import os
import random
import tracemalloc

import pytest
from sentencepiece import SentencePieceProcessor

from atelier.llm.queries import document_segmentations
from atelier.llm.segmentation import Segmenter, segmentations


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def all_ways(model, text):
    """Scores and ids of every way to cut the whole text, best first, from the library's own list of pieces."""
    library = SentencePieceProcessor(model_file=model)
    listed = [i for i in range(library.get_piece_size()) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
    pieces = {library.id_to_piece(i): (library.get_score(i), (i,)) for i in listed}
    worst = min(score for score, _ in pieces.values() if score > -1e8)
    marked = "▁" + text.replace(" ", "▁")
    for char in set(marked) - pieces.keys():
        pieces[char] = (worst - 10, tuple(library.piece_to_id(f"<0x{b:02X}>") for b in char.encode()))
    ways = [[(0.0, ())]]
    for end in range(1, len(marked) + 1):
        steps = [(start, *pieces[marked[start:end]]) for start in range(end) if marked[start:end] in pieces]
        ways.append([(s + more, ids + new) for start, more, new in steps for s, ids in ways[start]])
    return sorted(ways[-1], key=lambda w: -w[0])


@pytest.mark.parametrize("text", ["to be", "a  b", "in\nthe in", " x", "é一\U0001f600", "\n", "the the", "a\tb "])
def test_best_ways(model, text):
    use = Segmenter(model, 4)
    expected = all_ways(model, text)
    got = use.encode(text)
    assert [s for s, _ in got] == pytest.approx([s for s, _ in expected[:4]])
    valid = {ids: s for s, ids in expected}
    for score, ids in got:
        assert valid[tuple(memoryview(ids).cast("I"))] == pytest.approx(score)
    assert len({ids for _, ids in got}) == len(got)


def test_words_learnt_together_are_cut_as_alone(model):
    """Made-up words, some long and some with characters that are no piece."""
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdetin ëж一\n.-]^\\1") for _ in range(draw.randrange(70))) for _ in range(500)]
    together, alone = Segmenter(model, 3), Segmenter(model, 3)
    for text, ways in zip(texts, together.encode_all(texts), strict=True):
        best = [alone.word(word)[0] for word in alone._words(text)] if text else []
        assert ways[0][1] == b"".join(ids for _, ids in best)
        assert ways[0][0] == pytest.approx(sum(score for score, _ in best))
        assert all(together.decode(ids) == text for _, ids in ways)


def test_long_word_takes_little_memory(model):
    """A made-up text without spaces, in which every pair of letters may be one piece."""
    text = "".join(random.Random(3).choice("etaoinsrhl") for _ in range(40_000))
    use = Segmenter(model, 3)
    tracemalloc.start()
    ways = use.encode(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len({ids for _, ids in ways}) == 3 and all(use.decode(ids) == text for _, ids in ways)
    assert peak < 4000 * len(text)


def test_round_trips(spark, corpus, tiny_dir, model):
    library = SentencePieceProcessor(model_file=model)
    odd = [None, "", " ", "a  b \n\n c", "word " * 9000, "\x00\x01", "ééé"]
    docs = corpus(odd).union(spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(60))
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    rows = segmentations(docs, model, 3).collect()
    assert all(r.decoded for r in rows)
    assert {i for i, _ in texts} == {r.doc_id for r in rows}
    decoded = {(r.doc_id, library.decode(r.ids)) for r in rows}
    assert decoded == set(texts)
    assert segmentations(corpus([]), model, 3).collect() == []


def test_segmentations_of_a_corpus_have_their_ids(spark, corpus, tmp_path):
    corpus(["some text"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_segmentations(spark, str(tmp_path)).collect()
    assert rows and all(len(r.ids) == r.n_ids > 0 for r in rows)
