"""Flat byte and word array representations of text, so per-word operations are vectorised in numpy."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text a task processes at a time. The derived arrays use roughly 30 times as much memory.
SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_set(byte_values) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a table of 256 one-byte values, without upcasting the data to an index dtype."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


WHITE_SPACE = byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into a `vocabulary` of byte strings.

    Text `i` spans positions `bounds[i]:bounds[i + 1]`. `offsets` holds the starting byte offset of each word.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_group_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` words that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as one flat UTF-8 buffer. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def column(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self), buffers)

    def slices(self) -> Iterator["Texts"]:
        """Yield consecutive batches of about `SLICE_BYTES`, without splitting any text."""
        for start, end in iter_group_spans(self.bounds, SLICE_BYTES):
            bounds = self.bounds[start : end + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def words(self, word_bytes: np.ndarray = ~WHITE_SPACE) -> Words:
        """Tokenize the texts into maximal runs of bytes in the `word_bytes` lookup table."""
        in_word = np.concatenate([[False], translate(self.data, word_bytes), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        words_and_gaps = self._between(np.column_stack([starts, ends]).ravel())
        return self._coded(
            words_and_gaps.take(np.arange(0, 2 * len(starts), 2)), starts
        )

    def chunks(self, split_mask: np.ndarray) -> Words:
        """Split the texts before every byte set in `split_mask`. Unlike `words`, this preserves all bytes."""
        is_boundary = np.append(split_mask, False)
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1])
        return self._coded(self._between(starts), starts)

    def _between(self, starts: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(self.data))),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    def _coded(self, tokens: pa.Array, starts: np.ndarray) -> Words:
        encoded = tokens.dictionary_encode()
        return Words(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.bounds),
            starts,
        )


def counts_to_bounds(counts) -> np.ndarray:
    """Convert group sizes to boundaries: the start offset of each group, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [starts[i], starts[i] + counts[i]) into one flat array."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def iter_group_spans(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, end) spans of groups, each with at most `max_size` positions or one oversized group."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, side="right")) - 1,
        )
        yield start, end
        start = end


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_bounds(values)[bounds])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one span [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _HASH_MULTIPLIER + right)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive hashes. The result is indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
