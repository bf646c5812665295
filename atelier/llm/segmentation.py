"""Several best segmentations of a text into a SentencePiece model's pieces, and back to text.

All ways to cut a text into pieces form a lattice; a way's score is the sum of its pieces' scores.
A forward pass finds the best score up to every place.  A backward A* search then goes from the end to
the beginning, with those scores as its exact estimate of what is left, so it only follows ways that
belong to the result.

No piece goes on over the beginning of a word or over a line feed.  The forward pass therefore runs once
for each different word and also tells what the word's second way would cost.  A text's best segmentations
differ only in the words where that is least, so the search runs for these words alone.

New words of many texts take the forward pass together, place by place, as arrays.  Long words and those
with characters that are no piece take it alone.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from atelier.llm.shared import documents

#: Words one worker process remembers; when there are more, it forgets them all and begins again.
REMEMBERED_WORDS = 600_000
#: Words that take the forward pass together, and the longest of them.
WORDS_AT_ONCE, SHORT_WORD = 50_000, 48
#: Words whose several ways one worker process remembers.
REMEMBERED_SEARCHES = 50_000
_SPACE = "▁"
_NONE = float("-inf")


def _packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


def _runs(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of values that begin at `first`, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Segmenter:
    """Encodes and decodes with the pieces and scores of a model file, keeping the `n` best ways."""

    def __init__(self, path: str, n: int) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.n = n
        self._pieces: dict[str, tuple[int, float]] = {}
        self._bytes: dict[int, int] = {}
        text: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:-1], 16)] = i
                text.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                text.append(b"")
            else:
                self._pieces[piece] = (i, model.get_score(i))
                text.append(piece.replace(_SPACE, " ").encode())
        self._text_sizes = np.fromiter(map(len, text), np.int64, len(text))
        self._text_first = np.cumsum(self._text_sizes) - self._text_sizes
        self._text = np.frombuffer(b"".join(text), np.uint8)
        self._longest = max(map(len, self._pieces))
        self._joined = {piece[at : at + 2] for piece in self._pieces for at in range(len(piece) - 1)}
        # a character that is no piece is spelt in bytes, which is worse than any piece
        self._spelt = min(score for _, score in self._pieces.values() if score > -1e8) - 10
        # every piece with its score and ids, and every beginning of one with no score
        self._table: dict[str, tuple[float | None, tuple[int, ...]]] = {p[:end]: (None, ()) for p in self._pieces for end in range(2, len(p))}
        self._table |= {piece: (score, (i,)) for piece, (i, score) in self._pieces.items()}
        # the same as a tree: an edge is a node and the next character, and leads to the node of its own number + 1
        nodes = {b: i for i, b in enumerate(sorted({p[:end] for p in self._pieces for end in range(len(p) + 1)}, key=lambda b: (len(b), b)))}
        edges = np.array([nodes[b[:-1]] << 21 | ord(b[-1]) for b in nodes if b], np.int64)
        order = np.argsort(edges)
        found = [self._pieces.get(b, (-1, _NONE)) for b in nodes]
        self._edges, self._nodes = edges[order], order + 1
        self._node_ids, self._node_scores = np.array([i for i, _ in found]), np.array([score for _, score in found])
        self._forget()
        self._ways = lru_cache(REMEMBERED_SEARCHES)(self.word)

    def _forget(self) -> None:
        # number of each word, and by number what `_best` tells of it
        self._known: dict[str, int] = {}
        self._gaps, self._scores = np.zeros(0), np.zeros(0)
        self._first, self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _steps(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Pieces that end at a place: where they begin, their score and their ids."""
        for start in range(max(0, end - self._longest), end):
            if found := self._pieces.get(word[start:end]):
                yield start, found[1], (found[0],)
            elif start == end - 1:
                yield start, self._spelt, self._spell(word[start])

    def _spell(self, char: str) -> tuple[int, ...]:
        return tuple(self._bytes[b] for b in char.encode())

    def word(self, word: str) -> list[tuple[float, bytes]]:
        """The best ways to cut a word, best first; of equal ones that with the smaller ids from the end."""
        steps = [[], *(list(self._steps(word, end)) for end in range(1, len(word) + 1))]
        best = [0.0]
        for into in steps[1:]:
            best.append(max(best[start] + score for start, score, _ in into))
        # of equally good ways the one begun last goes on first, and smaller ids are begun last
        out, waiting, begun = [], [(-best[-1], 0, len(word), 0.0, None)], 0
        while waiting and len(out) < self.n:
            _, _, place, score, way = heapq.heappop(waiting)
            if not place:
                parts = []
                while way:
                    parts.append(way[0])
                    way = way[1]
                out.append((score, _packed(chain.from_iterable(parts))))
                continue
            for start, more, new in sorted(steps[place], key=lambda step: step[2][::-1], reverse=True):
                begun -= 1
                heapq.heappush(waiting, (-(best[start] + more + score), begun, start, more + score, (new, way)))
        return out

    def _best(self, word: str) -> tuple[float, float, list[int]]:
        """What the second way to cut a word costs against the first; the first one's score and ids.

        The second way leaves the first, seen from the end, at one place.  The two best scores up to each
        place therefore tell its cost without a search.
        """
        table, size = self._table, len(word)
        best, second = [0.0] + [_NONE] * size, [_NONE] * (size + 1)
        came, taken = [0] * (size + 1), [()] * (size + 1)
        for start in range(size):
            here = best[start]
            for end in range(start + 1, size + 1):
                found = table.get(word[start:end])
                if found is None:
                    if end > start + 1:
                        break
                    found = table[word[start]] = (self._spelt, self._spell(word[start]))
                score, ids = found
                if score is None:
                    continue
                total = here + score
                if total > best[end] or (total == best[end] and ids[-1] < taken[end][-1]):
                    second[end], best[end], came[end], taken[end] = best[end], total, start, ids
                elif total > second[end]:
                    second[end] = total
        place, gap, parts = size, -_NONE, []
        while place:
            gap = min(gap, best[place] - second[place])
            parts.append(taken[place])
            place = came[place]
        return gap, best[-1], list(chain.from_iterable(reversed(parts)))

    def _pieces_in(self, codes: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and tree node of all pieces in characters; `stop` is where the word of each one ends."""
        start, node, out = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for size in range(self._longest):
            inside = start + size < stop[start]
            start, node = start[inside], node[inside]
            edge = node << 21 | codes[start + size]
            at = np.minimum(np.searchsorted(self._edges, edge), len(self._edges) - 1)
            known = self._edges[at] == edge
            start, node = start[known], self._nodes[at[known]]
            whole = self._node_ids[node] >= 0
            out.append((start[whole], start[whole] + size + 1, node[whole]))
        starts, ends, nodes = zip(*out, strict=True)
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(nodes)

    def _best_of_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As `_best` for many words, all of whose characters are pieces: gaps, scores, numbers of ids and ids."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes) - sizes
        start, end, node = self._pieces_in(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), np.repeat(first + sizes, sizes))
        # places are numbered through all words; each word has one more than characters
        word = np.repeat(np.arange(len(words)), sizes)[start]
        place = end - first[word]
        order = np.argsort(place * (int(sizes.sum()) + 1) + end)
        start, end, node, place = (start + word)[order], (end + word)[order], node[order], place[order]
        ids, scores = self._node_ids[node], self._node_scores[node]
        n_places = int(sizes.sum()) + len(words)
        best, lead = np.zeros(n_places), np.zeros(n_places)
        came, taken = np.zeros(n_places, np.int64), np.zeros(n_places, np.int64)
        bounds = np.searchsorted(place, np.arange(1, int(sizes.max()) + 2))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            to, total = end[a:b], best[start[a:b]] + scores[a:b]
            group = np.flatnonzero(np.diff(to, prepend=-1))
            times = np.diff(group, append=b - a)
            top = np.maximum.reduceat(total, group)
            # of equally good pieces that with the smaller id
            tied = np.where(total == np.repeat(top, times), ids[a:b], len(self._text_sizes))
            chosen = tied == np.repeat(np.minimum.reduceat(tied, group), times)
            to = to[group]
            best[to], came[to], taken[to] = top, start[a:b][chosen], ids[a:b][chosen]
            lead[to] = top - np.maximum.reduceat(np.where(chosen, _NONE, total), group)
        begin = first + np.arange(len(words))
        gap, counts, steps = np.full(len(words), -_NONE), np.zeros(len(words), np.int64), []
        left, at = np.arange(len(words)), begin + sizes
        while len(left):
            gap[left] = np.minimum(gap[left], lead[at])
            counts[left] += 1
            steps.append((left, taken[at]))
            at = came[at]
            more = at > begin[left]
            left, at = left[more], at[more]
        stops = np.cumsum(counts)
        out = np.zeros(int(stops[-1]), "<u4")
        for back, (left, new) in enumerate(steps, 1):
            out[stops[left] - back] = new
        return gap, best[begin + sizes], counts, out

    def _best_in_parts(self, word: str) -> tuple[float, float, list[int]]:
        """As `_best`, from parts between which no piece goes on."""
        cuts = [at for at in range(1, len(word)) if word[at - 1 : at + 1] not in self._joined]
        parts = [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True)]
        gaps, scores, ids = zip(*map(self._best, parts), strict=True)
        return min(gaps), sum(scores), list(chain.from_iterable(ids))

    def _learn(self, words: set[str]) -> None:
        """Remember what `_best` tells of each word."""
        new = list(words - self._known.keys())
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = list(words)
        if not new:
            return
        unlisted = "".join(set().union(*new) - self._pieces.keys())
        alone = re.compile(f".{{{SHORT_WORD + 1}}}" + f"|[{re.escape(unlisted)}]" * bool(unlisted), re.DOTALL).search
        rest = [word for word in new if alone(word)]
        short = list(set(new).difference(rest)) if rest else new
        found = [self._best_of_all(short[i : i + WORDS_AT_ONCE]) for i in range(0, len(short), WORDS_AT_ONCE)]
        if rest:
            gaps, scores, ids = zip(*map(self._best_in_parts, rest), strict=True)
            found.append((np.array(gaps), np.array(scores), np.fromiter(map(len, ids), np.int64), np.fromiter(chain.from_iterable(ids), "<u4")))
        self._known.update(zip(chain(short, rest), range(len(self._known), len(self._known) + len(new)), strict=True))
        held = (self._gaps, self._scores, self._sizes, self._ids)
        self._gaps, self._scores, self._sizes, self._ids = map(np.concatenate, zip(held, *found, strict=True))
        self._first = np.cumsum(self._sizes) - self._sizes

    def _words(self, text: str) -> list[str]:
        words: list[str] = []
        for i, line in enumerate((_SPACE + text.replace(" ", _SPACE)).split("\n")):
            if i:
                words.append("\n")
            if 2 * _SPACE in line:
                words += re.findall(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+", line)
            elif line:
                first, *rest = line.replace(_SPACE, " " + _SPACE).split(" ")
                words += [first, *rest] if first else rest
        return words

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The text's best segmentations: score and ids (little-endian, 4 bytes each), best first."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[list[tuple[float, bytes]]]:
        """As `encode` for each text; new words are learnt together."""
        split = [self._words(text) if text else [] for text in texts]
        self._learn(set().union(*split))
        return map(self._ways_of_text, split)

    def _ways_of_text(self, words: list[str]) -> list[tuple[float, bytes]]:
        if not words:
            return [(0.0, b"")]
        at = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        sizes, total = self._sizes[at], float(self._scores[at].sum())
        ids, ends = _runs(self._ids, self._first[at], sizes).tobytes(), 4 * np.cumsum(sizes)
        # other words than these can only be cut otherwise in worse segmentations
        turned = np.argsort(self._gaps[at], kind="stable")[: self.n - 1].tolist()
        cuts = [self._ways(words[i]) for i in turned]
        ways = [
            (sum(cut[0][0] - cut[k][0] for cut, k in zip(cuts, choice, strict=True)), choice)
            for choice in product(*(range(len(cut)) for cut in cuts))
        ]
        out = []
        for cost, choice in heapq.nsmallest(self.n, ways):
            parts, done = [], 0
            for i, new in sorted((i, cut[k][1]) for i, cut, k in zip(turned, cuts, choice, strict=True)):
                parts += [ids[done : ends[i] - 4 * sizes[i]], new]
                done = ends[i]
            out.append((total - cost, b"".join([*parts, ids[done:]])))
        return out

    def decode(self, ids: bytes) -> str:
        pieces = np.frombuffer(ids, "<u4")
        text = _runs(self._text, self._text_first[pieces], self._text_sizes[pieces]).tobytes()
        return text[text.startswith(b" ") :].decode(errors="replace")


@lru_cache(maxsize=2)
def segmenter(path: str, n: int) -> Segmenter:
    """The worker process's segmenter for a model file, with what it remembers."""
    return Segmenter(path, n)


def segmentations(docs: DataFrame, model: str, n: int, with_ids: bool = True) -> DataFrame:
    """A row for each of the `n` best segmentations of every whole text.

    Returns doc_id, nth (from 0), score, n_ids, ids_crc32, decoded (whether the ids give the text back)
    and, `with_ids`, the ids.  A null or empty text has one segmentation, without ids; a short text may
    have fewer than `n`.  A text that holds the model's own space sign doesn't come back, as that sign
    decodes to a space.  Rows without an id are left out; repeated rows are each encoded.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = segmenter(model, n)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts, rows, found = part["text"].to_pylist(), [], []
                for doc_id, text, ways in zip(part["doc_id"].to_pylist(), texts, use.encode_all(texts), strict=True):
                    for nth, (score, ids) in enumerate(ways):
                        rows.append((doc_id, nth, score, len(ids) // 4, zlib.crc32(ids), use.decode(ids) == text))
                        found.append(ids)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                if with_ids:
                    ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "nth", "score", "n_ids", "ids_crc32", "decoded", "ids"][: 6 + with_ids]
    types = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_()]
    schema = "doc_id long, nth int, score double, n_ids long, ids_crc32 long, decoded boolean" + ", ids array<int>" * with_ids
    return documents(docs).mapInArrow(segment, schema)
