"""Sampled suffixes of texts, hashed so that equal passages give equal rows.

A window is any ``length``-byte string of a text. Out of all suffixes that start
in a window, one is chosen by content alone: the one whose first ``PREFIX`` bytes
have the smallest hash. Equal windows therefore choose the same suffix at the
same place, wherever they occur, and a few suffixes stand for all windows
(about one in ``(length - PREFIX) / 2`` bytes). Neighbouring windows that
choose the same suffix form one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PREFIX = 32
CHUNK_BYTES = 1 << 18  # bytes hashed at once; a task holds about 70 times as many
_POSITION_BITS = np.uint64(24)  # positions inside one chunk
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and powers of the base and of its inverse."""
    codes = np.random.default_rng(20_24).integers(0, 2**64, 256, dtype=np.uint64)
    powers = [np.full(CHUNK_BYTES + 1, x % 2**64, dtype=np.uint64)
              for x in (_BASE, pow(_BASE, -1, 2**64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return codes, powers[0], powers[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble: equal hashes stay equal, high bits depend on all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class HashedBytes:
    """Hash of any substring of up to ``CHUNK_BYTES`` bytes in constant time."""

    def __init__(self, data: np.ndarray):
        codes, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def pieces(sizes: np.ndarray, length: int) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of (text number, from, to) with at most ``CHUNK_BYTES`` bytes each.

    A longer text is cut so that each window lies in exactly one piece.
    """
    group, room = [], CHUNK_BYTES
    for i, size in enumerate(sizes.tolist()):
        at = 0
        while size - at >= length:
            if room < length or (size - at > room and room < CHUNK_BYTES):
                yield group
                group, room = [], CHUNK_BYTES
            end = min(size, at + room)
            group.append((i, at, end))
            room -= end - at
            at = end - length + 1
    if group:
        yield group


def sampled_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows that share a sampled suffix.

    ``data`` holds all texts one after another; text i lies between ``offsets[i]``
    and ``offsets[i + 1]``. Yields columns: text (its number), start (of the first
    window, in bytes), windows (how many), suffix (hash of the chosen suffix's
    prefix) and passage (hash of all bytes that the windows cover).
    """
    width = length - PREFIX + 1
    for group in pieces(np.diff(offsets), length):
        chunk = np.concatenate([data[offsets[i] + a:offsets[i] + b] for i, a, b in group])
        hashed = HashedBytes(chunk)
        prefix = hashed.all_of(PREFIX)
        order = (prefix >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(prefix), dtype=np.uint64)
        chosen = (_sliding_min(order, width) & np.uint64((1 << 24) - 1)).astype(np.int64)
        sizes = np.array([b - a for _, a, b in group])
        begin = np.concatenate([[0], np.cumsum(sizes)])
        last = begin[1:] - length  # each piece's last window
        change = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
        first = np.unique(np.concatenate([begin[:-1], change]))
        piece = np.searchsorted(begin, first, side="right") - 1
        inside = first <= last[piece]
        first, piece = first[inside], piece[inside]
        end = np.minimum(np.append(first[1:], last[-1] + 1), last[piece] + 1)
        text, origin = (np.array([g[k] for g in group]) for k in (0, 1))
        where = (chosen[first] - first).astype(np.uint64)
        yield {
            "text": text[piece],
            "start": (first - begin[piece] + origin[piece]),
            "windows": end - first,
            "suffix": prefix[chosen[first]].view(np.int64),
            "passage": (hashed.of(first, end + length - 1) + where).view(np.int64),
        }


def window_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, start within the text and hash of every window, for texts laid out as in ``sampled_runs``."""
    for group in pieces(np.diff(offsets), length):
        codes = HashedBytes(np.concatenate([data[offsets[i] + a:offsets[i] + b] for i, a, b in group])).all_of(length)
        sizes = np.array([b - a for _, a, b in group])
        begin = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        yield (np.repeat([i for i, _, _ in group], windows), within + np.repeat([a for _, a, _ in group], windows),
               codes[within + np.repeat(begin, windows)].view(np.int64))
