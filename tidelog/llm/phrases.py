"""Prefix-free parsing of byte strings into phrases, with numpy.

A rolling hash over 8-byte strings marks triggers: the position with the
smallest hash in any window of ``length`` bytes. Equal windows have the same
trigger at the same distance, wherever they stand, so the windows that share
a trigger form one phrase, and phrases cut repeated text in the same way in
every document. Every window has a trigger; there is no text without phrases.
"""

from __future__ import annotations

import numpy as np

GRAM = 8  # bytes under the rolling hash
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_POSITION_BITS = 24

_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the process."""
    if not _powers or len(_powers["up"]) < n:
        n = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of the 8 bytes that start at each position."""
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
    x *= _MULTIPLIER
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIER
    x ^= x >> np.uint64(29)
    return x


class Spans:
    """Hashes of any span of ``data`` of at least 8 bytes, from prefix sums."""

    def __init__(self, grams: np.ndarray):
        up, self.down = _power(len(grams) + 1)
        self.sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(grams * up[: len(grams)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = (self.sums[end - (GRAM - 1)] - self.sums[start]) * self.down[start]
        total += (end - start).astype(np.uint64)
        total *= _MULTIPLIER
        total ^= total >> np.uint64(31)
        return total.view(np.int64)


def triggers(grams: np.ndarray, length: int) -> np.ndarray:
    """For each window start, the position of its trigger: the smallest hash
    among the 8-byte strings inside the window, the leftmost on a tie."""
    low = np.uint64((1 << _POSITION_BITS) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while width * 2 <= span:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    if width < span:
        ranked = np.minimum(ranked[: len(ranked) - (span - width)], ranked[span - width :])
    return (ranked & low).astype(np.int64)


def phrases(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The phrases of the texts that lie end to end in ``data`` (each ends at
    one of ``ends``): ``start`` and ``count`` of the windows of a phrase,
    ``context`` (hash of the bytes that all windows on the same side of the
    trigger contain) and ``phrase`` (hash of all bytes of its windows).

    The windows that start well before the trigger and the ones that start
    near it form phrases of their own, so that a context always has more than
    half of a window's bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return {"start": none, "count": none, "context": none, "phrase": none}
    grams = gram_hashes(data)
    at = triggers(grams, length)
    near = (length - GRAM) // 2
    begin = np.arange(len(at))
    side = at * 2 + (at - begin <= near)
    for end in ends[:-1]:  # windows that would cross into the next text
        side[max(0, end - length + 1) : end] = -1
    cut = np.flatnonzero(np.diff(side, prepend=-2))
    count = np.diff(cut, append=len(side))
    keep = side[cut] >= 0
    start, count = cut[keep], count[keep]
    trigger, right = side[start] >> 1, (side[start] & 1).astype(bool)
    spans = Spans(grams)
    context = spans.hash(np.where(right, trigger, trigger - near - 1), np.where(right, trigger + length - near, trigger + GRAM))
    return {"start": start, "count": count, "context": context, "phrase": spans.hash(start, start + count + length - 1)}
