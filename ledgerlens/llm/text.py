"""Array operations on the texts of an Arrow column.

A column's texts lie end to end in one byte buffer.  These helpers cut it into
runs of whole texts and find words, lines and n-grams of a run with a few array
passes, so the cost per text does not depend on a Python loop.  Nulls count as
empty texts; a text of any length is one run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
#: Texts in a run; with 12 bits for a text's place in its run, 52 are left for a key.
RUN_TEXTS = 1 << 12
KEY_BITS = 52

#: The six ASCII characters that separate words: space, and tab to carriage return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII capitals as small letters, all other bytes as they are.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Small letters, with a space for every ASCII character that is neither letter nor digit.
PLAIN = np.array([code if code > 127 or chr(code).isalnum() else 32 for code in LOWER], np.uint8)

_random = np.random.default_rng(7)
_BYTE_KEYS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Run(NamedTuple):
    """Whole texts ``first`` to ``last`` (exclusive) of a column; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Stretches of a run's bytes, in order, with the text that each lies in."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a string column into runs of whole texts of about ``size`` bytes."""
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + RUN_TEXTS, len(texts))
        yield Run(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def step(keys: np.ndarray, number: int) -> np.ndarray:
    """A new even key for each key, another one for each number."""
    return mix(keys + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (in place)."""
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def spans(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Longest stretches of true bytes that do not cross the end of a text."""
    count, size = len(offsets) - 1, len(inside)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < size]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Spans(np.repeat(np.arange(count), np.diff(np.searchsorted(start, offsets))), start, end)


def words(run: Run) -> Spans:
    return spans(~SPACE[run.data], run.offsets)


def span_keys(data: np.ndarray, found: Spans) -> np.ndarray:
    """A 64-bit key of each stretch's bytes; equal stretches have equal keys wherever they lie."""
    if not len(found.start):
        return np.empty(0, np.uint64)
    size = 1 << max(20, int(len(data)).bit_length())
    if size not in _powers:
        _powers.clear()
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    up, down = _powers[size]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * up[: len(data)], out=sums[1:])
    return mix((sums[found.end] - sums[found.start]) * down[found.start])


def windows(text: np.ndarray, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every window of ``width`` words inside a text."""
    size = max(0, len(keys) - width + 1)
    sums = np.zeros(size, np.uint64)
    for k in range(width):
        sums += keys[k : k + size] * _STEPS[k]
    first = np.flatnonzero(text[:size] == text[len(text) - size :])
    return first, mix(sums[first])


def shingles(text: np.ndarray, keys: np.ndarray, count: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts and keys of all windows of ``width`` words; a shorter text is one window, an empty one none."""
    sizes = np.bincount(text, minlength=count)
    firsts = np.cumsum(sizes) - sizes
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    rest = sizes[short].astype(np.uint64)
    for k in range(width - 1):
        there = sizes[short] > k
        rest[there] += keys[firsts[short[there]] + k] * _STEPS[k]
    first, whole = windows(text, keys, width)
    return np.concatenate([text[first], short]), np.concatenate([whole, mix(rest)])


def distinct(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys, ordered, cut to 52 bits."""
    both = np.unique((text.astype(np.uint64) << np.uint64(KEY_BITS)) | (keys >> np.uint64(64 - KEY_BITS)))
    return (both >> np.uint64(KEY_BITS)).astype(np.int64), both & np.uint64((1 << KEY_BITS) - 1)


def byte_ngrams(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts and values of all stretches of ``width`` bytes (up to 8) inside a text."""
    whole = max(0, len(data) - width + 1)
    values = np.zeros(whole, np.uint64)
    for k in range(width):
        values <<= np.uint64(8)
        values |= data[k : k + whole]
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = text[:whole] == text[width - 1 :] if whole else np.empty(0, bool)
    return text[:whole][inside], values[inside]


class Lookup:
    """Finds which of many keys are in a small set; ``keys`` holds the set in order."""

    BITS = 20

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.taken = np.zeros(1 << self.BITS, bool)
        self.taken[self._slot(self.keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which places in ``keys`` hold a key of the set, and which one."""
        there = np.flatnonzero(self.taken[self._slot(keys)])
        if not len(there) or not len(self.keys):
            return there[:0], there[:0]
        place = np.searchsorted(self.keys, keys[there]).clip(0, len(self.keys) - 1)
        same = self.keys[place] == keys[there]
        return there[same], place[same]


def plain_words(run: Run) -> tuple[Spans, np.ndarray]:
    """Words without case or ASCII punctuation, and their keys."""
    data = PLAIN[run.data]
    found = spans(data != 32, run.offsets)
    return found, span_keys(data, found)


def per_text(kind: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each text's bytes are true in ``kind``."""
    sums = np.zeros(len(kind) + 1, np.int64)
    np.cumsum(kind, out=sums[1:])
    return np.diff(sums[offsets])
