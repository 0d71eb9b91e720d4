"""Tokenize texts into arrays of word IDs for operators that scan sliding word windows.

Each task processes its Arrow batches in slices that fit in the CPU cache. Words and windows are dictionary-encoded
rather than hashed, so counts based on their IDs are exact.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

# Both token patterns behave the same on characters and on UTF-8 bytes, in Java and in Python.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SLICE_BYTES = 2**18
NO_WORD = -1


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, stored in flat arrays."""

    vocabulary: np.ndarray  # distinct words, as bytes
    ids: np.ndarray  # vocabulary index of each word
    text: np.ndarray  # index of the text containing each word
    bounds: np.ndarray  # word offsets: text i spans bounds[i]:bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.text[positions], minlength=len(self.bounds) - 1)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and word IDs of every sliding window of ``size`` words.

        A text with at least one but fewer than ``size`` words yields a single window padded with ``NO_WORD``.
        """
        counts = self.counts
        starts = concat_ranges(
            self.bounds[:-1], np.where(counts >= size, counts - size + 1, counts > 0)
        )
        windows = sliding_window_view(np.pad(self.ids, (0, size)), size)[starts]
        lengths = counts[self.text[starts]]
        short_idx = np.flatnonzero(lengths < size)
        windows[short_idx] = np.where(
            np.arange(size) < lengths[short_idx, None], windows[short_idx], NO_WORD
        )
        return starts, windows


def split_words(texts: pa.Array, pattern: str, lower: bool) -> TokenizedBatch:
    """Tokenize ``texts``, lowercasing A-Z first if ``lower`` is set. A null text yields no words."""
    encoded = encode_utf8(texts)
    data = b" ".join([b"", *encoded, b""])
    data = data.lower() if lower else data
    word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
    in_word = np.frombuffer(
        data.translate(bytes(byte in word_bytes for byte in range(256))), np.bool_
    )
    edges = np.append(np.flatnonzero(in_word[1:] != in_word[:-1]) + 1, len(data))
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, *map(pa.py_buffer, (edges, data))]
    )
    words = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    bounds = np.searchsorted(
        edges[:-1:2], np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    text_idx = np.repeat(np.arange(len(encoded), dtype=np.int32), np.diff(bounds))
    return TokenizedBatch(
        words.dictionary.to_numpy(zero_copy_only=False),
        words.indices.to_numpy(),
        text_idx,
        bounds,
    )


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows of integer columns. Return each row's code and a representative row index per code."""
    rows = np.ascontiguousarray(np.column_stack(columns), np.int32)
    row_bytes = pa.Array.from_buffers(
        pa.binary(4 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = row_bytes.dictionary_encode()
    codes = encoded.indices.to_numpy()
    representative_idx = np.empty(len(encoded.dictionary), np.int64)
    representative_idx[codes] = np.arange(len(codes))
    return codes, representative_idx


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the integers along the last axis."""
    hashes = np.full(rows.shape[:-1], rows.shape[-1], np.uint64) << np.uint64(32)
    for column in np.moveaxis(rows, -1, 0):
        hashes += column.astype(np.uint64, copy=False)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def iter_batch_slices(*texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about ``SLICE_BYTES`` of text. An oversized row gets its own slice."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 64
        for column in texts
    )
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes) // SLICE_BYTES) | (sizes[:-1] > SLICE_BYTES)
        )
        + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps slices of one or more text columns to one value per row."""

    def apply_to_slices(*texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in texts))
                for rows in iter_batch_slices(*texts)
            ]
        )

    return F.arrow_udf(apply_to_slices, return_type)
