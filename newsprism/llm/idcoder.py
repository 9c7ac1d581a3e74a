"""A lossless coder for token ids: predictions of order 0 to 2 drive a range coder.

Ids are cut into blocks. A block starts with empty models, so it can be read
alone, and carries a CRC-32 of its ids. Many blocks are coded side by side, one
NumPy lane each.

For every id the models name candidates: what followed the last two ids before
(order 2), what followed the last one (order 1), and ids used lately, kept in a
small table (order 0). The range coder writes which of them is right, or that none
is. Its probabilities mix two adaptive estimates, one that follows the block slowly and
one that follows it fast. An order-0 hit adds one byte for the place
in the table, a miss adds the id itself.

Layout of coded blocks, little-endian: `TOK1`, width of an id in bytes (u8), number
of blocks (u32); per block its ids, CRC-32, range-coder words, order-0 hits and misses
(u32 each); then all range-coder words (u32), all table places (u8), all missed ids.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BLOCK_IDS = 2048
MAGIC = b"TOK1"

_RECENT_BITS, _CONTEXT_BITS = 8, 8
_TOTAL_BITS = 15
_LOW32 = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)
_STEP = np.uint64(_TOTAL_BITS)
_HEAD = np.dtype([("ids", "<u4"), ("crc", "<u4"), ("words", "<u4"), ("recent", "<u4"), ("missed", "<u4")])

_MARGIN = 32
_BORDER = np.arange(3, dtype=np.int32)[:, None]
_LOWEST = _MARGIN * (_BORDER + 1)
_SPREAD = np.int32((1 << _TOTAL_BITS) - 4 * _MARGIN)


class _Models:
    """The models of all lanes. Only the last lane can end early, so the first n lanes are those at work."""

    def __init__(self, lanes: int, width: int):
        kind = np.dtype(f"<u{width}")
        self.contexts = np.arange(lanes, dtype=np.int64) << _CONTEXT_BITS
        self.places = np.arange(lanes, dtype=np.int64) << _RECENT_BITS
        self.after_two = np.zeros(lanes << _CONTEXT_BITS, kind)
        self.after_one = np.zeros(lanes << _CONTEXT_BITS, kind)
        self.recent = np.zeros(lanes << _RECENT_BITS, kind)
        self.slow = np.tile((_BORDER + 1) * np.int32(1 << (_TOTAL_BITS - 2)), (1, lanes))
        self.fast = self.slow.copy()
        self.last = np.zeros(lanes, np.uint32)
        self.two_at = self.one_at = self.contexts

    def guesses(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """What followed the last two ids before, and what followed the last one."""
        return self.after_two.take(self.two_at[:n]), self.after_one.take(self.one_at[:n])

    def borders(self, n: int) -> np.ndarray:
        """The three inner borders between the shares of the four outcomes."""
        return (self.slow[:, :n] + self.fast[:, :n]) >> 1

    def learn(self, n: int, ids: np.ndarray, outcome: np.ndarray, mixed: np.ndarray, place: np.ndarray) -> None:
        """`mixed` are the hashed ids and `place` their places in the table of recent ids."""
        self.after_two[self.two_at[:n]] = ids
        self.after_one[self.one_at[:n]] = ids
        self.recent[place] = ids
        aim = (_BORDER >= outcome) * _SPREAD + _LOWEST
        for estimate, rate in ((self.slow, 6), (self.fast, 4)):
            part = estimate[:, :n]
            part += (aim - part) >> rate
        shift = np.uint32(32 - _CONTEXT_BITS)
        self.one_at = self.contexts[:n] + (mixed >> shift)
        self.two_at = self.contexts[:n] + ((mixed + self.last[:n]) >> shift)
        self.last = mixed * np.uint32(2246822519)


def _spread_out(ids: np.ndarray) -> np.ndarray:
    return ids.astype(np.uint32) * np.uint32(2654435761)


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """All ids (unsigned, up to 32 bits) as coded blocks of `block_ids`; the last may be shorter."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n_blocks = -(-len(ids) // block_ids)
    lengths = np.minimum(block_ids, len(ids) - np.arange(n_blocks) * block_ids)
    head = np.zeros(n_blocks, _HEAD)
    head["ids"] = lengths
    head["crc"] = [crc32(ids[i * block_ids : (i + 1) * block_ids]) for i in range(n_blocks)]
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    steps = np.zeros(n_blocks * block_ids, f"<u{width}")
    steps[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(n_blocks, block_ids).T)
    outcomes = np.full(steps.shape, 3, np.uint8)
    places = np.zeros(steps.shape, np.uint8)
    models, coder = _Models(n_blocks, width), _Encoder(n_blocks)
    last = int(lengths[-1]) if n_blocks else 0
    for t in range(min(block_ids, int(lengths.max(initial=0)))):
        n = n_blocks if t < last else n_blocks - 1
        now = steps[t, :n]
        two, one = models.guesses(n)
        mixed = _spread_out(now)
        at = mixed >> np.uint32(32 - _RECENT_BITS)
        place = models.places[:n] + at
        not_two, not_one = now != two, now != one
        outcome = not_two * (1 + not_one * (1 + (models.recent.take(place) != now).astype(np.int32)))
        coder.put(n, models.borders(n), outcome)
        models.learn(n, now, outcome, mixed, place)
        outcomes[t, :n], places[t, :n] = outcome, at
    valid = np.arange(block_ids)[:, None] < lengths[None, :]
    recent, missed = ((outcomes == 2) & valid).T, ((outcomes == 3) & valid).T
    head["recent"], head["missed"] = recent.sum(axis=1), missed.sum(axis=1)
    head["words"], words = coder.finish()
    return b"".join(
        [
            MAGIC,
            struct.pack("<BI", width, n_blocks),
            head.tobytes(),
            words.astype("<u4").tobytes(),
            places.T[recent].tobytes(),
            steps.T[missed].tobytes(),
        ]
    )


def decode(coded: bytes) -> np.ndarray:
    """The ids again; a block that does not match its checksum is an error."""
    if coded[:4] != MAGIC:
        raise ValueError("not a file of coded token ids")
    width, n_blocks = struct.unpack_from("<BI", coded, 4)
    head = np.frombuffer(coded, _HEAD, n_blocks, 9)
    at = 9 + head.nbytes
    n_words, n_recent, n_missed = (int(head[c].sum()) for c in ("words", "recent", "missed"))
    words = np.frombuffer(coded, "<u4", n_words, at)
    places = np.frombuffer(coded, np.uint8, n_recent, at + 4 * n_words)
    missed = np.frombuffer(coded, f"<u{width}", n_missed, at + 4 * n_words + n_recent)
    place_at, missed_at = (np.cumsum(head[c], dtype=np.int64) - head[c] for c in ("recent", "missed"))
    lengths = head["ids"].astype(np.int64)
    block_ids, last = int(lengths.max(initial=0)), int(lengths[-1]) if n_blocks else 0
    steps = np.zeros((block_ids, n_blocks), f"<u{width}")
    models, coder = _Models(n_blocks, width), _Decoder(words, head["words"])
    for t in range(block_ids):
        n = n_blocks if t < last else n_blocks - 1
        now, one = models.guesses(n)
        outcome = coder.take(n, models.borders(n))
        np.copyto(now, one, where=outcome == 1)
        found = np.flatnonzero(outcome == 2)
        now[found] = models.recent.take(models.places.take(found) + places.take(place_at.take(found)))
        place_at[found] += 1
        lost = np.flatnonzero(outcome == 3)
        now[lost] = missed.take(missed_at.take(lost))
        missed_at[lost] += 1
        mixed = _spread_out(now)
        models.learn(n, now, outcome, mixed, models.places[:n] + (mixed >> np.uint32(32 - _RECENT_BITS)))
        steps[t, :n] = now
    ids = steps.T.reshape(-1)[: int(lengths.sum())]
    size = block_ids * 4
    raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    if [crc32(raw[i * size : (i + 1) * size]) for i in range(n_blocks)] != head["crc"].tolist():
        raise ValueError("a block of token ids is damaged: its checksum does not match")
    return ids


class _Range:
    """[low, low + range) of 64 bits for each lane; 32 bits leave when the range is below 2^32."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes, dtype=np.int64)
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
        self.edges = np.zeros((5, lanes), np.uint64)
        self.edges[4] = 1 << _TOTAL_BITS

    def narrow(self, n: int, borders: np.ndarray, outcome: np.ndarray) -> np.ndarray:
        """Take the outcome's share; the lanes whose range has become small."""
        edges = self.edges[:, :n]
        edges[1:4] = borders
        at = outcome * len(self.lane) + self.lane[:n]
        begin = self.edges.take(at)
        unit = self.range[:n] >> _STEP
        self.low[:n] += unit * begin
        self.range[:n] = unit * (self.edges.take(at + len(self.lane)) - begin)
        small = np.flatnonzero(self.range[:n] <= _LOW32)
        if len(small):
            low, wide = self.low[small], self.range[small]
            over = (low >> _WORD) != ((low + wide - np.uint64(1)) >> _WORD)
            # the range reaches over a 32-bit border: keep only what lies before it
            self.range[small] = np.where(over, (~low & _LOW32) + np.uint64(1), wide) << _WORD
            self.low[small] = low << _WORD
            self.sent = low >> _WORD
        return small


class _Encoder(_Range):
    def __init__(self, lanes: int):
        super().__init__(lanes)
        self.of: list[np.ndarray] = []
        self.out: list[np.ndarray] = []

    def put(self, n: int, borders: np.ndarray, outcome: np.ndarray) -> None:
        small = self.narrow(n, borders, outcome)
        if len(small):
            self.of.append(small)
            self.out.append(self.sent)

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Words per lane, and all words, lane by lane."""
        of = np.concatenate([*self.of, self.lane, self.lane])
        out = np.concatenate([*self.out, self.low >> _WORD, self.low & _LOW32])
        return np.bincount(of, minlength=len(self.lane)), out[np.argsort(of, kind="stable")]


class _Decoder(_Range):
    def __init__(self, words: np.ndarray, counts: np.ndarray):
        super().__init__(len(counts))
        self.words = words.astype(np.uint64)
        self.at = np.cumsum(counts, dtype=np.int64) - counts
        self.code = (self.words[self.at] << _WORD) | self.words[self.at + 1] if len(counts) else self.low
        self.at += 2

    def take(self, n: int, borders: np.ndarray) -> np.ndarray:
        share = ((self.code[:n] - self.low[:n]) // (self.range[:n] >> _STEP)).astype(np.int32)
        first, second, third = borders
        outcome = (share >= first).astype(np.int32) + (share >= second) + (share >= third)
        small = self.narrow(n, borders, outcome)
        if len(small):
            self.code[small] = (self.code[small] << _WORD) | self.words[self.at[small]]
            self.at[small] += 1
        return outcome
