"""Words of many texts at once, as NumPy arrays inside Arrow batches.

`index_words` finds where the words of a batch begin and end and gives each a
64-bit hash; `window_hashes` names every run of k consecutive words. Both work
on the UTF-8 bytes, so a text is never turned into a Python list of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_500_000
"""Text handled at once; a longer single text is handled alone and whole."""

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_BLOCK = 1 << 20


@dataclass(frozen=True)
class WordRule:
    """`inside[b]`: byte b belongs to a word. `fold[b]`: what b counts as (None: itself)."""

    inside: np.ndarray
    fold: np.ndarray | None = None


def byte_table(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


def lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


BLANK_SEPARATED = WordRule(byte_table([(0x20, 0x20), (0x09, 0x0D)]))
"""Words are whatever stands between ASCII white space."""

PLAIN_LOWER = WordRule(byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)]), lower_ascii())
"""Lower-cased runs of ASCII letters, digits and non-ASCII characters."""


@dataclass(frozen=True)
class Words:
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    """Index of each text's first word, and at the end the number of words."""
    offsets: np.ndarray
    """Where each text's bytes begin, and at the end the number of bytes."""

    def bytes_where(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each text the table of 256 marks."""
        return np.diff(np.searchsorted(np.flatnonzero(table[self.data]), self.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return _hash_words(self.data, self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about SLICE_BYTES of text, so that arrays made from it stay small."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def index_words(texts: pa.Array, rule: WordRule) -> Words:
    data, offsets = text_bytes(texts)
    if rule.fold is not None:
        data = rule.fold[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = rule.inside[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    going_on = inside.copy()
    going_on[offsets] = False
    ends = np.flatnonzero(before & ~going_on)
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BYTE_BASE, _BLOCK + 1)
_INVERSE = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
_DOWN = _powers(_INVERSE, _BLOCK + 1)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        n = int(ends[to - 1] - base)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BYTE_BASE, n + 1), _powers(_INVERSE, n + 1))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data[base : base + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (total[e] - total[s]) * down[s]
        at = to
    return mixed(out)


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit name for the k values from each position on; there are len(words) - k + 1."""
    if len(words) < k:
        return np.zeros(0, dtype=np.uint64)
    whole, whole_width, part, width = None, 0, words, 1
    while True:
        if k & width:
            if whole is None:
                whole = part
            else:
                n = len(whole) - width
                whole = part[:n] * np.uint64(pow(int(_WORD_BASE), whole_width, 1 << 64)) + whole[width:]
            whole_width += width
        if whole_width == k:
            return mixed(whole[: len(words) - k + 1])
        part = part[:-width] * np.uint64(pow(int(_WORD_BASE), width, 1 << 64)) + part[width:]
        width *= 2
