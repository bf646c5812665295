"""A language model of the corpus, and how likely it finds each text.

A word's probability after another mixes how often it followed that word with how likely it is
anywhere: P(w|v) = (n(v,w) + PRIOR * P(w)) / (n(v) + PRIOR), where P(w) is its smoothed share of all
tokens.  The first part, n(v,w) / (n(v) + PRIOR), is kept in tries (see `trie`).

No task needs the whole model.  Texts are read once, into blocks of word numbers.  For each block its
distinct words go to the shards that count them, and its distinct pairs to the shards whose tries hold
them; both send back figures for just these words and pairs.  A pair's shard depends on its first
word.  After a very frequent word it depends on the second one, so no shard gets all its followers.

Words are 64-bit hashes.  Tries keep 40 bits of them, so about one follower in a million is another
word's; counts and probabilities of single words are not affected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared import keep, new_folder
from atelier.llm.text import blocks, prefix_hash, span_hash, utf8, words
from atelier.llm.trie import KEY_BITS, Trie, coded, decoded

#: Weight of a word's overall probability, in observations.
PRIOR = 200
#: Added to each word's count.
ADDED = 0.1
#: Tokens of texts in a block (more only where one text has more), and tokens for each shard.
BLOCK_TOKENS = 3_000_000
SHARD_TOKENS = 2_000_000
#: A word that is at least this share of all tokens has its followers in all shards.
FREQUENT = 0.001

#: Stands for the end of a text, and for what comes before its first word.
_END = np.uint64(0)
_KEY_SHIFT = np.uint64(64 - KEY_BITS)
_BLOCK = "block long, doc_ids binary, ends binary, training binary, tokens binary, words binary, n_tokens long, n_training long"


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all lowest bytes, then all second ones, and so on."""
    values = np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1) if len(values) else b""


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.zeros(0, kind)
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def token_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Texts (doc_id, text) as blocks: each token as the number of its word among the block's words."""

    def packed_block(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc_ids, is_training, lengths, hashes = (np.concatenate(column) for column in zip(*rows, strict=True))
        known, tokens = np.unique(np.append(hashes, _END), return_inverse=True)
        tokens = tokens[:-1].astype(np.uint32)
        block = int.from_bytes(np.random.default_rng().bytes(8), "little", signed=True)
        values = [block, doc_ids.tobytes(), np.cumsum(lengths).tobytes(), is_training.tobytes(), _packed(tokens), _packed(known)]
        values += [len(tokens), int(lengths[is_training].sum())]
        return pa.RecordBatch.from_pydict({name: [v] for name, v in zip(names, values, strict=True)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], 0
        for batch in batches:
            raw, offsets = utf8(batch["text"])
            ids, is_training = batch["doc_id"].to_numpy(), batch["training"].to_numpy(zero_copy_only=False).astype(bool)
            for first, last in blocks(offsets):
                text, inner = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                start, end, at = words(text, inner)
                hashes = np.insert(np.maximum(span_hash(prefix_hash(text, lower=True), start, end), 1), at[1:], _END)
                rows.append((ids[first:last], is_training[first:last], np.diff(at) + 1, hashes))
                waiting += len(hashes)
                if waiting >= BLOCK_TOKENS:
                    yield packed_block(rows)
                    rows, waiting = [], 0
        if rows:
            yield packed_block(rows)

    names = [column.split()[0] for column in _BLOCK.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return texts.where("doc_id IS NOT NULL").mapInArrow(read, _BLOCK)


def _in_training(row: dict) -> np.ndarray:
    """For each token of a block, whether its text is one to learn from."""
    ends = np.frombuffer(row["ends"], np.int64)
    return np.repeat(np.frombuffer(row["training"], bool), np.diff(ends, prepend=0))


def _slices(shard: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Where each shard's entries stand in an array sorted by shard."""
    edges = np.searchsorted(shard, np.arange(shards + 1))
    return [(s, slice(a, b)) for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def word_counts(corpus: DataFrame, shards: int, at_least: float) -> DataFrame:
    """Rows for each block and shard with its words' counts in the texts to learn from.

    A further row for each shard (without a block) has its number of distinct words and those that
    occur `at_least` so often.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, tokens = _unpacked(row["words"], np.uint64), _unpacked(row["tokens"], np.uint32)
                counts = np.bincount(tokens[_in_training(row)], minlength=len(known)).astype(np.uint32)
                parts = _slices(_shard(known, shards), shards)
                columns = [s for s, _ in parts], [row["block"]] * len(parts), [_packed(known[i]) for _, i in parts], [_packed(counts[i]) for _, i in parts]
                yield pa.RecordBatch.from_pydict(dict(zip(["shard", "block", "words", "counts"], columns, strict=True)))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        known = [_unpacked(w, np.uint64) for w in part["words"]]
        counts = np.concatenate([_unpacked(c, np.uint32) for c in part["counts"]])
        distinct, at = np.unique(np.concatenate(known), return_inverse=True)
        total = np.bincount(at, counts, len(distinct)).astype(np.uint64)
        replies = np.split(total[at], np.cumsum([len(w) for w in known])[:-1])
        often = (total >= at_least) & (total > 0)
        return pd.DataFrame(
            {
                "shard": int(part["shard"].iloc[0]),
                "block": pd.array([*part["block"], None], "Int64"),
                "reply": [*map(_packed, replies), b""],
                "distinct": [0] * len(part) + [int((total > 0).sum())],
                "frequent": [b""] * len(part) + [np.stack([distinct[often], total[often]]).tobytes()],
            }
        )

    sent = corpus.select("block", "ends", "training", "tokens", "words").mapInArrow(send, "shard long, block long, words binary, counts binary")
    return sent.groupBy("shard").applyInPandas(count, "shard long, block long, reply binary, distinct long, frequent binary")


class Pairs:
    """A block's distinct pairs of neighbouring tokens, by shard."""

    def __init__(self, row: dict, shards: int, frequent: np.ndarray) -> None:
        self.words, self.tokens = _unpacked(row["words"], np.uint64), _unpacked(row["tokens"], np.uint32)
        n = np.uint64(len(self.words))
        # a text's first token follows the end of the one before; word 0 is the end
        before = np.append(np.uint32(0), self.tokens[:-1]).astype(np.uint64)
        self.of_tokens = before * n + self.tokens
        pairs = np.unique(self.of_tokens)
        first, second = pairs // n, pairs % n
        by_word = _shard(self.words, shards)
        spread = np.isin(self.words, frequent)[first]
        shard = np.where(spread, by_word[second], by_word[first])
        order = np.argsort(shard, kind="stable")
        self.pairs, self.order, self.first, self.second = pairs, order, first[order], second[order]
        self.parts = _slices(shard[order], shards)


def pair_shares(corpus: DataFrame, shards: int, frequent: dict[int, int], folder: str) -> DataFrame:
    """Rows for each block and shard with the codes of its pairs, from tries written to `folder`."""
    spread = np.array(sorted(frequent), np.uint64)
    totals = {int(np.uint64(word) >> _KEY_SHIFT): count for word, count in frequent.items()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = Pairs(row, shards, spread)
                learned = np.sort(pairs.of_tokens[_in_training(row)])
                ordered = pairs.pairs
                counts = (np.searchsorted(learned, ordered, "right") - np.searchsorted(learned, ordered, "left"))[pairs.order]
                keys = pairs.words >> _KEY_SHIFT
                for shard, i in pairs.parts:
                    edge = np.flatnonzero(np.diff(pairs.first[i], prepend=np.uint64(2**63)))
                    lengths = np.diff(edge, append=i.stop - i.start)
                    arrays = keys[pairs.first[i][edge]], lengths.astype(np.uint32), keys[pairs.second[i]], counts[i].astype(np.uint32)
                    values = [shard, row["block"], *map(_packed, arrays)]
                    yield pa.RecordBatch.from_pydict({name: [v] for name, v in zip(names, values, strict=True)}, schema=arrow)

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        shard = int(part["shard"].iloc[0])
        lengths = [_unpacked(v, np.uint32) for v in part["lengths"]]
        contexts = [np.repeat(_unpacked(v, np.uint64), n) for v, n in zip(part["contexts"], lengths, strict=True)]
        followers = [_unpacked(v, np.uint64) for v in part["followers"]]
        counts = np.concatenate([_unpacked(v, np.uint32) for v in part["counts"]])
        path = f"{folder}/{shard:08d}-{np.random.default_rng().bytes(4).hex()}.trie"
        _trie(np.concatenate(contexts), np.concatenate(followers), counts, totals).write(path)
        trie = Trie.open(path)
        replies = [_packed(trie.find(c, f)) for c, f in zip(contexts, followers, strict=True)]
        return pd.DataFrame({"shard": shard, "block": part["block"], "reply": replies})

    names = ["shard", "block", "contexts", "lengths", "followers", "counts"]
    arrow = pa.schema([("shard", pa.int64()), ("block", pa.int64()), *[(name, pa.binary()) for name in names[2:]]])
    sent = corpus.select("block", "ends", "training", "tokens", "words").mapInArrow(
        send, "shard long, block long, contexts binary, lengths binary, followers binary, counts binary"
    )
    return sent.groupBy("shard").applyInPandas(answer, "shard long, block long, reply binary")


def _trie(contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray, totals: dict[int, int]) -> Trie:
    """The trie of pairs with their counts; `totals` has the counts of contexts that other shards share."""
    seen = counts > 0
    known, place = np.unique(contexts[seen], return_inverse=True)
    pairs, at = np.unique((place.astype(np.uint64) << np.uint64(KEY_BITS)) | followers[seen], return_inverse=True)
    n = np.bincount(at, counts[seen], len(pairs))
    place = (pairs >> np.uint64(KEY_BITS)).astype(np.int64)
    total = np.bincount(place, n, len(known))
    for i, context in enumerate(known.tolist() if totals else []):
        total[i] = totals.get(context, total[i])
    share = n / (total[place] + PRIOR)
    return Trie.of(known, np.bincount(place, minlength=len(known)), pairs & np.uint64((1 << KEY_BITS) - 1), coded(share))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text (doc_id, text) by a model learned from those where `training` is true.

    Tokens are words, A-Z in lower case, and an end after each text; a null text has the end alone.
    Rows without a doc_id are left out.  Per row: doc_id, n_tokens, n_known (tokens that the model has
    seen), train_tokens, base_score (by words alone) and score, common logarithms of probabilities.
    """
    corpus = keep(token_blocks(docs, training), "token-blocks")
    n_tokens, n_training = corpus.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_training"), F.lit(0))).first()
    shards = max(16, -(-n_tokens // SHARD_TOKENS))
    counted = keep(word_counts(corpus, shards, FREQUENT * n_training), "word-counts")
    distinct = counted.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    # at most 1 / FREQUENT words
    often = [np.frombuffer(r["frequent"], np.uint64).reshape(2, -1) for r in counted.where("length(frequent) > 0").select("frequent").collect()]
    frequent = {int(w): int(n) for pair in often for w, n in pair.T}
    spread = np.array(sorted(frequent), np.uint64)
    shares = pair_shares(corpus, shards, frequent, new_folder(docs.sparkSession, "tries"))

    def score(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0].to_dict()
        replies = replies.sort_values("shard")
        count, share = (
            np.concatenate([_unpacked(v, kind) for v in replies["reply"][replies["kind"] == of]])
            for of, kind in ((0, np.uint64), (1, np.uint16))
        )
        pairs = Pairs(row, shards, spread)
        alone = (count + ADDED) / (n_training + ADDED * (distinct + 1))
        likely = np.empty(len(pairs.pairs))
        likely[pairs.order] = decoded(share) + PRIOR / (count[pairs.first] + PRIOR) * alone[pairs.second]
        ends = np.frombuffer(row["ends"], np.int64)
        starts = np.append(0, ends[:-1])
        tokens = pairs.tokens
        total = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame(
            {
                "doc_id": np.frombuffer(row["doc_ids"], np.int64),
                "n_tokens": ends - starts,
                "n_known": total((count > 0)[tokens].astype(np.int64)),
                "train_tokens": n_training,
                "base_score": total(np.log10(alone)[tokens]),
                "score": total(np.log10(likely)[np.searchsorted(pairs.pairs, pairs.of_tokens)]),
            }
        )

    replies = counted.where("block IS NOT NULL").select("block", "shard", "reply", F.lit(0).alias("kind")).unionByName(
        shares.select("block", "shard", "reply", F.lit(1).alias("kind"))
    )
    scored = corpus.groupBy("block").cogroup(replies.groupBy("block"))
    return scored.applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
