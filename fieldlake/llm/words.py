"""Vectorized tokenization of Arrow text batches into NumPy arrays, avoiding per-word loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def release_memory() -> None:
    """Release unused memory held by this worker's allocators.

    Spark reuses Python workers, and Arrow and NumPy each retain freed memory. Without this, a
    worker's memory grows to the sum of the peak usage of every operator it has run.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``max_bytes`` of ``text``."""
    release_memory()
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run; a new run starts whenever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every input bit affects every bit of the 64-bit hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.full(count // 1024 + 1, low[-1]))
    return np.multiply.outer(high, low).ravel()[:count]


class RollingHash:
    """Hashes any span of a sequence in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(_BASE, len(values)) * values, out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


@dataclass
class WordSpans:
    """Word i is ``units[starts[i]:ends[i]]``; text t has words ``offsets[t]:offsets[t + 1]``."""

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return RollingHash(self.units + 1)(self.starts, self.ends)


def _split_words(
    code_units: np.ndarray, word_mask: np.ndarray, text_lengths: list[int]
) -> WordSpans:
    """Find the word spans in texts concatenated with a single non-word code unit as separator."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = counts_to_offsets(np.array(text_lengths, np.int64) + 1)
    return WordSpans(
        code_units, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split texts on ASCII whitespace, returning spans of UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    code_units = np.frombuffer(b" ".join(encoded), np.uint8)
    word_mask = (code_units != 0x20) & ((code_units < 0x09) | (code_units > 0x0D))
    return _split_words(code_units, word_mask, list(map(len, encoded)))


def tokenize_letters(texts: pa.Array) -> WordSpans:
    """Split texts into runs of Unicode letters, returning spans of lowercase code points."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_units = np.frombuffer(" ".join(lowercased).encode("utf-32-le"), "<u4")
    return _split_words(
        code_units,
        np.strings.isalpha(code_units.view("<U1")),
        list(map(len, lowercased)),
    )
