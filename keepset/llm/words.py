"""Executor-side helpers that represent words as NumPy arrays of byte ranges and hashes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables of the bytes that are part of a word, including all bytes of non-ASCII characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

_ROW_BYTES = 256
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text``.

    Intermediate arrays are many times larger than the text, so this bounds a task's memory usage.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(lengths.astype(np.int64) + _ROW_BYTES) // size
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def get_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row differing from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total count."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine a few values element-wise into one hash. ``first`` must already be hashed."""
    combined = first * _HASH_MULTIPLIER
    for other in others:
        combined += other
        combined *= _HASH_MULTIPLIER
    return mix64(combined)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        *(hashes[shift : shift + n_windows] for shift in range(width))
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch, indexed consecutively. Text ``i`` spans ``firsts[i]:firsts[i + 1]``."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, optionally lowercasing ASCII letters."""
        data, text_offsets = get_text_buffer(texts)
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        first_word_indices = np.searchsorted(starts, text_offsets)
        return cls(
            data.lower() if lower else data,
            text_offsets,
            starts,
            ends,
            first_word_indices,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words within a single text."""
        return expand_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. All but long words are read eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (uint64_view[self.starts[pending] + offset] & mask)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def lists(self, positions: np.ndarray, counts: np.ndarray) -> pa.ListArray:
        """Return a list of ``counts[i]`` consecutive words starting at each ``positions[i]``."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = slice_to_arrow_array(self.data, offsets)
        words = gaps_and_words.take(2 * expand_ranges(positions, counts) + 1)
        return pa.ListArray.from_arrays(counts_to_offsets(counts), words)


def slice_to_arrow_array(
    data: bytes | np.ndarray, offsets: np.ndarray, arrow_type=pa.string()
) -> pa.Array:
    """Return the bytes between consecutive offsets as a zero-copy Arrow array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)
