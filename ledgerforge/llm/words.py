"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of word bytes in the UTF-8 text. Its hash is a
polynomial over per-byte random values, so upper and lower case can share a
value and separators have none. Everything runs on numpy arrays of one
slice of a batch; ``slices`` keeps the slices small, so memory follows the
longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: list[int], fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[separators] = 0
    return values


#: Words between white space, as written and with A-Z lower-cased.
SPACED = _byte_values([32, *range(9, 14)], fold_case=False)
SPACED_FOLDED = _byte_values([32, *range(9, 14)], fold_case=True)
#: Runs of digits, letters and all non-ASCII characters, with A-Z lower-cased.
ALPHANUMERIC = _byte_values([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)],
                            fold_case=True)
#: Runs of ASCII signs.
SIGNS = _byte_values([*range(33), *range(48, 58), *range(65, 91), *range(97, 123), *range(127, 256)],
                     fold_case=False)
#: Lines that hold anything.
LINES = _byte_values([10], fold_case=False)


@dataclass
class Words:
    """Word hashes of some texts in order, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)]).astype(np.int64)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts and the offsets of each; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def hash_words(texts: pa.Array, values: np.ndarray, first_bytes: int | None = None) -> Words:
    """Hash every word of every text, or its first bytes, under one of the byte rules above."""
    data, offsets = text_buffers(texts)
    codes = values[data]
    first = codes != 0
    first[1:] &= codes[:-1] == 0
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = codes[begins] != 0
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts), np.int64))
    spans = np.diff(np.append(starts, len(codes)))
    powers = np.cumprod(np.full(int(max(spans.max(), starts[0])) + 1, _STEP))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, spans)
    terms = codes[starts[0]:] * powers[place]
    if first_bytes:
        terms[place >= first_bytes] = 0
    hashes = np.add.reduceat(terms, starts - starts[0])
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(mix(hashes), counts)


def windows(words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and where each starts."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owners = words.owners
    at = np.flatnonzero(owners[:n] == owners[length - 1:])
    factor = mix(np.array([2 * seed + length], np.uint64))[0] | np.uint64(1)
    total = words.hashes[:n].copy()
    for k in range(1, length):
        total *= factor
        total += words.hashes[k:k + n]
    return mix(total[at]), at
