"""Canonical length-limited Huffman codes for streams of token ids, with numpy.

A code is described by its length per id alone. A block of ids is one run of
bits, with the bit offset of every ``CHECKPOINT_IDS``-th id beside it; decoding
starts at all these offsets at once and looks each id up in one table.
"""

from __future__ import annotations

import numpy as np

MAX_LENGTH = 20
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Bits of each id's code: the shortest total with no code above ``limit`` bits; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # Package-merge: pair up what one more bit would cost, deepest level first.
    level, single = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        single.append(by_weight < len(weights))
    take = 2 * len(weights) - 2
    for own in reversed(single):
        n = int(own[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Codebook:
    """Codes and decoding table for given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.width = int(lengths.max(initial=1))
        spans = 1 << (self.width - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (self.width - self.lengths[order])
        self._order, self._spans, self._table = order, spans, None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offsets of every ``CHECKPOINT_IDS``-th one."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        size, code = self.lengths[ids], self.codes[ids]
        ends = np.cumsum(size)
        at = ends - size
        word, free = at >> 6, 64 - (at & 63) - size
        over = free < 0
        value = np.where(over, code >> np.maximum(-free, 0).astype(np.uint64), code << np.maximum(free, 0).astype(np.uint64))
        out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(value, first)
        out[word[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: int(ends[-1] + 7) // 8], at[::CHECKPOINT_IDS]

    def decode(self, bits: bytes, starts: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        if self._table is None:
            table = np.zeros(1 << self.width, np.uint32)
            table[: self._spans.sum()] = np.repeat(self._order, self._spans)
            self._table = table
        data = np.frombuffer(bits + bytes(8), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(data, 4)
        at, last = np.array(starts, np.int64), len(windows) - 1
        out = np.zeros((CHECKPOINT_IDS, len(at)), np.uint32)
        for i in range(min(CHECKPOINT_IDS, count)):
            # The last lane may run past its end; what it reads there is cut off below.
            near = windows[np.minimum(at >> 3, last)].view(">u4")[:, 0].astype(np.int64)
            found = self._table[(near >> (32 - self.width - (at & 7))) & ((1 << self.width) - 1)]
            out[i] = found
            at += self.lengths[found]
        return out.T.reshape(-1)[:count]
