"""An n-gram trie of two levels in a few flat arrays: contexts, and the words that follow them.

Rising sequences are Elias-Fano coded: the low bytes of each number are stored as they are, and what
is left above them as gaps in a bitmap, at about two bits a number.

- `contexts` are the keys of words that others follow.
- `pointers` say where each context's followers begin and end.
- `followers` are the keys of following words.  They rise within a context only; adding the context's
  place times the range of keys makes the whole level one rising sequence.  A follower is found by
  looking for the successor of its key among the followers of its context alone.
- `codes` are the followers' smoothed probabilities, rounded to steps of equal ratio.

A file holds these arrays one after the other, to be mapped into memory and searched in place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from atelier.llm.shared import located

#: Bits of a word's key.
KEY_BITS = 40
#: Steps of a probability's common logarithm.
STEPS = 2048


def coded(probability: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes from 1 on; code 0 is kept for followers that are not there."""
    return (np.minimum(np.rint(-np.log10(probability) * STEPS), 65534) + 1).astype(np.uint16)


def decoded(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1 - codes.astype(float)) / STEPS), 0.0)


class Rising:
    """An Elias-Fano coded sequence of numbers that never falls."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low, self.high = low, high
        self.size, self.shift = len(low), np.uint64(8 * low.shape[1])
        ones = np.bitwise_count(high).astype(np.int64)
        self._before = {1: np.cumsum(np.append(0, ones)), 0: np.cumsum(np.append(0, 64 - ones))}

    @staticmethod
    def of(values: np.ndarray) -> Rising:
        values = np.ascontiguousarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bytes = -(-max(0, (top // max(n, 1)).bit_length() - 1) // 8)
        above = (values >> np.uint64(8 * low_bytes)).astype(np.int64) if low_bytes < 8 else np.zeros(n, np.int64)
        bits = np.zeros(((int(above[-1]) if n else 0) + n + 1 + 63) // 64 * 64, bool)
        bits[above + np.arange(n)] = True
        low = np.ascontiguousarray(values.view(np.uint8).reshape(n, 8)[:, :low_bytes])
        return Rising(low, np.packbits(bits, bitorder="little").view(np.uint64))

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Place in the bitmap of the set (or unset) bit number `rank`."""
        before = self._before[bit]
        word = np.searchsorted(before, rank, "right") - 1
        bits = self.high[np.minimum(word, len(self.high) - 1)]
        bits = bits if bit else ~bits
        left = (rank - before[word]).astype(np.int64)
        place = np.zeros(len(rank), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = left >= count
            left, place = left - np.where(beyond, count, 0), place + np.where(beyond, half, 0)
            bits = np.where(beyond, bits >> np.uint64(half), bits)
        return word * 64 + place

    def _low(self, index: np.ndarray) -> np.ndarray:
        out = np.zeros(len(index), np.uint64)
        for i in range(self.low.shape[1]):
            out |= self.low[index, i].astype(np.uint64) << np.uint64(8 * i)
        return out

    def at(self, index: np.ndarray) -> np.ndarray:
        above = (self._select(index, 1) - index).astype(np.uint64)
        return self._low(index) | (above << self.shift)

    def successor(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Index of the first number from `begin` to `end` that is not less than the value; else `end`."""
        above = (values >> self.shift).astype(np.int64)
        # numbers with the same high part stand together, between two unset bits
        zeros = len(self.high) * 64 - self.size
        first = np.where(above > 0, self._select(np.clip(above - 1, 0, zeros - 1), 0) - above + 1, 0)
        last = self._select(np.minimum(above, zeros - 1), 0) - np.minimum(above, zeros - 1)
        first, last = np.clip(first, begin, end), np.clip(last, begin, end)
        below = values & np.uint64((1 << int(self.shift)) - 1)
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            less = self._low(middle) < below[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            last[open_] = np.where(less, last[open_], middle)
        return first


class Trie:
    """Contexts, their followers and the followers' probabilities."""

    def __init__(self, contexts: Rising, pointers: Rising, followers: Rising, codes: np.ndarray) -> None:
        self.contexts, self.pointers, self.followers, self.codes = contexts, pointers, followers, codes

    @staticmethod
    def of(contexts: np.ndarray, counts: np.ndarray, followers: np.ndarray, codes: np.ndarray) -> Trie:
        """From sorted context keys, the number of followers of each, and these with their codes."""
        ends = np.cumsum(np.append(0, counts))
        place = np.repeat(np.arange(len(contexts), dtype=np.uint64), counts)
        return Trie(Rising.of(contexts), Rising.of(ends), Rising.of((place << np.uint64(KEY_BITS)) | followers), codes)

    def find(self, contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The code of each (context, follower), 0 for those that are not there."""
        out = np.zeros(len(contexts), np.uint16)
        n = self.contexts.size
        if not n:
            return out
        zero = np.zeros(len(contexts), np.int64)
        place = self.contexts.successor(contexts, zero, zero + n)
        asked = np.flatnonzero(place < n)
        asked = asked[self.contexts.at(place[asked]) == contexts[asked]]
        place = place[asked]
        begin, end = (self.pointers.at(place + i).astype(np.int64) for i in (0, 1))
        values = (place.astype(np.uint64) << np.uint64(KEY_BITS)) | followers[asked]
        index = self.followers.successor(values, begin, end)
        inside = index < end
        asked, index, values = asked[inside], index[inside], values[inside]
        same = self.followers.at(index) == values
        out[asked[same]] = self.codes[index[same]]
        return out

    def _arrays(self) -> Iterator[np.ndarray]:
        for level in (self.contexts, self.pointers, self.followers):
            yield from (level.high, level.low)
        yield self.codes

    def write(self, path: str) -> None:
        store, inner = located(path)
        arrays = [np.ascontiguousarray(a) for a in self._arrays()]
        head = json.dumps([[a.dtype.str, a.shape] for a in arrays]).encode()
        with store.open_output_stream(inner, compression=None) as out:
            out.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
            for a in arrays:
                out.write(a.tobytes() + bytes(-a.nbytes % 8))

    @staticmethod
    def open(path: str) -> Trie:
        """The trie in a file: mapped into memory from a local or mounted disk, else read from its store."""
        store, inner = located(path)
        with pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner) as source:
            data = source.read_buffer()
        length = int.from_bytes(data[:8].to_pybytes(), "little")
        at, arrays = 8 + length + -length % 8, []
        for kind, shape in json.loads(data[8 : 8 + length].to_pybytes()):
            n = int(np.prod(shape))
            arrays.append(np.frombuffer(data, kind, n, at).reshape(shape) if n else np.zeros(shape, kind))
            at += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        levels = [Rising(low, high) for high, low in zip(arrays[0:6:2], arrays[1:6:2], strict=True)]
        return Trie(*levels, arrays[6])
