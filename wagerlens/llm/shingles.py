"""Vectorised word and shingle hashes of whole texts, for use inside tasks.

A word is a maximal run of bytes of the lower-cased UTF-8 text that are no gaps.  By
default gaps are space, tab, newline, vertical tab, form feed and carriage return;
``PUNCTUATION`` takes every ASCII character but letters and digits.  Hashes are 64-bit
polynomial hashes over a fixed random byte table, finished with a bit mixer, so
every executor computes the same value without shared state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from wagerlens.shipping import ship_by_value

ship_by_value(__name__)

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (wraps silently)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand and reused."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + (1 << 16))
            self.up, self.down = _powers(BASE, size), _powers(BASE_INVERSE, size)
        return self.up, self.down


def lowered(text: str | None) -> str:
    """Lower case with every character in its place, also those whose lower case is longer."""
    lower = (text or "").lower()
    if len(lower) == len(text or ""):
        return lower
    return "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased UTF-8 texts in runs of about ``CHUNK_BYTES``; a longer text is a run of its own."""
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = lowered(text).encode("utf-8", "surrogatepass")
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            run, first, size = [], i, 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def word_hashes(
    run: list[bytes], powers: Powers, gaps: np.ndarray = IS_SPACE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a run of texts, byte offset of each word in the joined run,
    and per text the index of its first word (one more entry closes the last text).

    With ``prefixes`` the hashes have a row for the words and one for their first
    bytes of each such length.
    """
    joined = np.frombuffer(b" ".join(run) + b" ", dtype=np.uint8)
    space = gaps[joined]
    inside = ~space
    starts = np.flatnonzero(inside & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], inside[:-1])))
    up, down = powers.upto(len(joined) + 1)
    sums = np.empty(len(joined) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_VALUES[joined] * up[: len(joined)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    if prefixes:
        heads = [mix((sums[np.minimum(starts + k, ends)] - sums[starts]) * down[starts] + np.uint64(k)) for k in prefixes]
        words = np.stack([words, *heads])
    begins = np.concatenate(([0], np.cumsum([len(x) + 1 for x in run])))
    return words, starts, np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words that lies in one text, and the bounds per text.

    A text with fewer words has one shingle, all of its words; a text without
    words has none.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.concatenate(([0], np.cumsum(per_text)))
    if not len(words):
        return np.empty(0, dtype=np.uint64), out
    owner = np.repeat(np.arange(len(counts)), per_text)
    at = bounds[:-1][owner] + (np.arange(out[-1]) - out[:-1][owner])
    total = np.zeros(out[-1], dtype=np.uint64)
    last = bounds[1:][owner]
    short = counts[owner] < size
    for k in range(size):
        place = at + k
        term = words[np.minimum(place, len(words) - 1)] * BASE + np.uint64(k + 1)
        total = mix(total ^ np.where(short & (place >= last), np.uint64(0), term))
    return total, out
