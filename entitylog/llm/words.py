"""Word and line statistics of one text, computed on its UTF-8 bytes.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WINDOW = 8
SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
# Odd multipliers, one for each doubling of a window's length.
_STEPS = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 1 << 64) for i in range(32)], np.uint64)


def window_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key of every run of ``size`` consecutive ids (none if there are fewer)."""
    if len(ids) < size:
        return np.empty(0, np.uint64)
    keys, length, out, at = ids.astype(np.uint64), 1, None, 0
    count = len(ids) - size + 1
    for step in _STEPS:
        if size & length:
            part = keys[at:at + count]
            out = part.copy() if out is None else (out ^ (out >> np.uint64(29))) * step + part
            at += length
        if 2 * length > size:
            return out
        keys = (keys[:-length] ^ (keys[:-length] >> np.uint64(31))) * step + keys[length:]
        length *= 2
    raise ValueError("window too long")


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in a ``size``-word window that occurs twice or more, the first included."""
    if len(words) <= size:
        return 0
    keys = window_keys(np.fromiter(map(hash, words), np.int64, len(words)), size)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    # Starts are ascending, so each window adds the words past the end of the one before.
    return int(size + np.minimum(np.diff(starts), size).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256)


_ODD = 0xD6E8FEB86659FD93
_INVERSE = pow(_ODD, -1, 1 << 64)


@lru_cache(maxsize=2)
def _table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return _table(base, max(1 << 16, 1 << count.bit_length()))[:count]


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with their bits spread evenly."""
    keys = (keys ^ (keys >> np.uint64(32))) * _STEPS[1]
    keys = (keys ^ (keys >> np.uint64(29))) * _STEPS[2]
    return keys ^ (keys >> np.uint64(32))


def keys_between(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each stretch of bytes, the same in every process."""
    # Sums of byte times power give each stretch's polynomial, once moved back to power 0.
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(codes)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes))[starts])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


_SPACE = np.isin(np.arange(256), SPACES)


def word_keys(data: bytes) -> np.ndarray:
    """A 64-bit key of every word, the same in every process."""
    codes = np.frombuffer(data, np.uint8)
    return keys_between(codes, *runs(~_SPACE[codes])) if len(codes) else np.empty(0, np.uint64)
