"""Token ids of whole texts, through the tokenizers library.

Web text repeats its words, so each worker process remembers the ids of the pieces it has
met.  A text is cut only where the tokenizer itself always cuts: before a single space or line
feed that stands between two other characters, and between a letter and the punctuation that ends
a piece.  The ids are therefore those of the whole text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces one worker process remembers; later new ones are encoded each time they occur.
REMEMBERED_PIECES = 600_000
#: Characters of short texts that are encoded together.
GROUP_CHARS = 500_000
#: New pieces in one call of the tokenizer, whose time grows with the square of the special tokens in a text.
MARKED_PIECES = 200
#: Punctuation cut off the end of a word.  An apostrophe may belong to it, and "<" may begin a special token's name.
_ENDING = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"


@lru_cache(maxsize=100_000)
def ends_word(char: str) -> bool:
    """Whether a character is a letter and stays one when the tokenizer normalises it.

    Some letters become another letter and a combining mark, which the tokenizer keeps with the
    punctuation after it.
    """
    return char.isalpha() and all(c.isalpha() for c in unicodedata.normalize("NFC", unicodedata.normalize("NFC", char).lower()))


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    `drops_space`: the tokenizer gives white space no ids of its own.  Special tokens' names in
    a text are ordinary text.
    """

    def __init__(self, path: str, drops_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True
        self._marked = Tokenizer.from_file(path)
        self._mark = next(t.content for t in self._marked.get_added_tokens_decoder().values() if t.special)
        self._mark_id = self._marked.token_to_id(self._mark)
        self._drops_space = drops_space
        self._known: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _pieces(self, text: str) -> list[str]:
        if self._drops_space:
            return text.replace("\n", " ").split(" ")
        pieces = text.replace("\n", " \0").split(" ")
        pieces[0] = "\1" + pieces[0]
        return pieces

    def _original(self, piece: str) -> str | None:
        """The part of the text a piece stands for; None if the text mustn't be cut beside it."""
        if self._drops_space:
            return piece
        kind, rest = (piece[0], piece[1:]) if piece[:1] in ("\0", "\1") else (" ", piece)
        if not rest or rest[0].isspace() or rest[-1].isspace() or "\0" in rest or "\1" in rest:
            return None
        return {"\0": "\n", "\1": "", " ": " "}[kind] + rest

    def _parts(self, piece: str) -> tuple[str, ...]:
        """A piece as a word and the punctuation after it, where it is both."""
        word = piece.rstrip(_ENDING)
        if len(word) == len(piece) or not ends_word(word[-1:]):
            return (piece,)
        return word, ("" if self._drops_space else "\1") + piece[len(word) :]

    def _learn(self, pieces: set[str]) -> dict[str, bytes | None]:
        """Ids of pieces not met before, encoded many at a time with a special token between them."""
        cut = {piece: self._parts(piece) for piece in pieces}
        new: dict[str, bytes | None] = dict.fromkeys(set(chain.from_iterable(cut.values())).difference(self._known))
        joined = []
        for part in new:
            original = self._original(part)
            if original is None:
                continue
            if "<" in original or not original:
                new[part] = self._whole(original)
            else:
                joined.append((part, original))
        for first in range(0, len(joined), MARKED_PIECES):
            some = joined[first : first + MARKED_PIECES]
            text = self._mark.join([original for _, original in some])
            ids = np.array(self._marked.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self._mark_id), len(ids)).tolist()
            raw, start = ids.tobytes(), 0
            for (part, _), end in zip(some, ends, strict=True):
                new[part] = raw[4 * start : 4 * end]
                start = end + 1
        for piece, parts in cut.items():
            if len(parts) == 2:
                word, ending = (new[p] if p in new else self._known[p] for p in parts)
                new[piece] = None if word is None or ending is None else word + ending
        if len(self._known) + len(new) <= REMEMBERED_PIECES:
            self._known.update(new)
        return new

    def encode_all(self, texts: list[str]) -> list[bytes]:
        split = list(map(self._pieces, texts))
        unknown = set(chain.from_iterable(split)).difference(self._known)
        new = self._learn(unknown) if unknown else {}
        out = []
        for text, pieces in zip(texts, split, strict=True):
            found = list(map(self._known.get, pieces))
            if None in found:
                found = [new.get(p) if f is None else f for p, f in zip(pieces, found, strict=True)]
            out.append(self._whole(text) if None in found else b"".join(found))
        return out

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def encoder(path: str, drops_space: bool) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, with what it remembers."""
    return TextEncoder(path, drops_space)


def encoded(batches: Iterator[pa.RecordBatch], path: str, drops_space: bool) -> Iterator[tuple[int, bytes]]:
    """Ids of each document of batches with doc_id and text, in their order."""
    encode_all = encoder(path, drops_space).encode_all
    for batch in batches:
        doc_ids: list[int] = []
        texts: list[str] = []
        held = 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= GROUP_CHARS:
                yield from zip(doc_ids, encode_all(texts), strict=True)
                doc_ids, texts, held = [], [], 0
        if texts:
            yield from zip(doc_ids, encode_all(texts), strict=True)
