"""Word shingles of whole texts as sorted sets of 64-bit hashes, computed on arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed together up to this many bytes at a time.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(11)
_LETTERS = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A to Z read as a to z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finishing step of common 64-bit hashes)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its hash."""
    gap = _SPACE[raw]
    begins = ~gap
    begins[1:] &= gap[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    place = np.arange(len(raw)) - starts[np.cumsum(begins) - 1]
    place[: starts[0]] = 0
    powers = np.full(int(place.max()) + 1, _STEP)
    powers[0] = 1
    values = _LETTERS[raw] * np.multiply.accumulate(powers)[place]
    values[gap] = 0
    return starts, _mixed(np.add.reduceat(values, starts))


def shingle_sets(texts: Sequence[bytes], words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct ``words``-word shingles of each UTF-8 text, in turn.

    A-Z count as a-z, and words are separated by ASCII white space.  A text with
    fewer words has one shingle, its whole sequence; one without words has none.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end]) + 1
            end += 1
        lengths = np.array([len(t) + 1 for t in texts[at:end]])
        starts, hashes = _words(np.frombuffer(b" ".join(texts[at:end]) + b" ", np.uint8))
        bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        count = max(0, len(hashes) - words + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(words):
            runs = runs * _STEP + hashes[i : i + count]
        runs = _mixed(runs)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            elif last > first:
                short = np.array([last - first], np.uint64)
                for word in range(first, last):
                    short = short * _STEP + hashes[word]
                yield _mixed(short)
            else:
                yield np.empty(0, np.uint64)
        at = end
