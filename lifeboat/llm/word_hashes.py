"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

Letters A to Z count as lower case. Words are longest runs without ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACES = b" \t\n\x0b\x0c\r"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """A fixed random number for each byte; capitals share that of their small letter, spaces have 0."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


_VALUES = _byte_values()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs give different outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts with about ``limit`` bytes together; a longer text is alone."""
    lengths = np.frombuffer(pc.fill_null(pc.binary_length(texts), 0).cast("int64").buffers()[1], np.int64)[: len(texts)]
    start, size = 0, 0
    for i, length in enumerate(lengths):
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts) > start:
        yield start, len(texts)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text i has the words bounds[i] to bounds[i + 1].

    Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    values = _VALUES[data]
    in_word = values != 0
    opens = in_word.copy()
    opens[1:] &= ~in_word[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[firsts] = in_word[firsts]
    starts = np.flatnonzero(opens)
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    spans = np.diff(starts, append=len(data))
    powers = np.full(int(spans.max()), _MULTIPLIER)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    places = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    hashes = np.add.reduceat(values[starts[0]:] * powers[places], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, no words give none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        total = mix(total + words[k : len(words) - width + 1 + k])
    return np.unique(total)
