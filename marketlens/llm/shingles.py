"""Hash the word n-grams of texts with array operations, without a Python step per word."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64
_CHUNK_WORDS = 1 << 16
_SPACE = 32
_SEPARATORS = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else _SPACE for c in range(256))


def _powers(count: int, step: int) -> np.ndarray:
    out = np.full(count, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the step and of its inverse, grown as texts need them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            count = max(count, 1 << 16)
            cls.up, cls.down = _powers(count, _STEP), _powers(count, pow(_STEP, -1, 1 << 64))
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_FACTOR)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_STEP)
    return values ^ (values >> np.uint64(32))


def range_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each data[start:end] that depends on these bytes alone."""
    up, down = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of each run of ``words`` words, or of all words where there are fewer.

    Words are runs of ASCII digits and letters and of characters beyond ASCII, in
    lower case. A text without words has no shingles.
    """
    found = (text or "").lower().encode().translate(_SEPARATORS).split()
    if not found:
        return np.zeros(0, np.uint64)
    span = min(words, len(found))
    parts = []
    for at in range(0, len(found) - span + 1, _CHUNK_WORDS):
        data = b" ".join(found[at:at + _CHUNK_WORDS + span - 1])
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == _SPACE)
        starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])
        count = len(starts) - span + 1
        parts.append(range_hashes(data, starts[:count], ends[span - 1:]))
    return np.unique(np.concatenate(parts))
