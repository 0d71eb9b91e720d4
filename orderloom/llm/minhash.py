"""Column functions for shingling, circulant MinHash LSH banding and exact Jaccard similarity.

Circulant MinHash (Li and Li, "C-MinHash", 2021) needs two permutations instead of one per coordinate. The first
permutes the input set. Coordinate ``k`` is the minimum over that set of the second permutation, circularly shifted by
``k``. All values of a shingle are thus contiguous in memory, and a signature is a minimum over slices of one array.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from xxhash import xxh3_64_intdigest

from orderloom.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    hash_rows,
    to_list_array,
    factorize_rows,
    split_words,
    make_text_udf,
)

# Size of the shingle hash space that the two permutations operate on. Together they take 8 MB.
HASH_SPACE_SIZE = 2**20

# Number of shingles processed per signature update.
SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH parameters for near-duplicate detection.

    A text's shingles are its distinct sequences of ``shingle_words`` words, after lower-casing A-Z. A shorter text is
    one shingle, and a text without words has none. Two texts are similar if their Jaccard similarity is at least
    ``percent`` percent. With the default bands, the false negative rate is about 1e-6 at 75% similarity and about
    2e-9 at 80%. When lowering ``percent``, lower ``rows_per_band`` as well.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 51
    rows_per_band: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows_per_band) < 1
            or self.percent > 100
        ):
            raise ValueError("all sizes must be positive, and percent at most 100")

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant permutation, the latter with wraparound padding."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(HASH_SPACE_SIZE).astype(np.int32) for _ in range(2)
        )
        return initial_perm, np.resize(
            circulant_perm, HASH_SPACE_SIZE + self.bands * self.rows_per_band - 1
        )

    def sketch(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``size`` (the distinct shingle count) and ``buckets`` (one hash per band)."""
        broadcast_perms = spark.sparkContext.broadcast(self.permutations())

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hashes, sizes = hash_shingles(texts, self.shingle_words)
            bands = compute_signatures(hashes, sizes, *broadcast_perms.value).reshape(
                len(texts), self.bands, self.rows_per_band
            )
            buckets = hash_rows(bands).view(np.int64) + np.arange(self.bands)
            columns = [
                sizes,
                to_list_array(buckets.ravel(), np.full(len(texts), self.bands)),
            ]
            return pa.StructArray.from_arrays(columns, ["size", "buckets"])

        return make_text_udf(compute_sketches, "size bigint, buckets array<bigint>")(
            text
        )

    def shingles(self, text: Column) -> Column:
        """Return an array column with the 64-bit hashes of the distinct shingles."""

        def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
            hashes, sizes = hash_shingles(texts, self.shingle_words)
            return to_list_array(hashes.view(np.int64), sizes)

        return make_text_udf(compute_shingle_hashes, "array<bigint>")(text)

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two texts meet the Jaccard threshold, comparing full shingle sets by word instead of hash."""

        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            words = split_words(
                pa.concat_arrays([left_texts, right_texts]),
                WHITESPACE_TOKEN_PATTERN,
                lower=True,
            )
            starts, windows = words.windows(self.shingle_words)
            sides, pair_ids = np.divmod(words.text[starts], len(left_texts))
            shingle_ids, unique_indices = factorize_rows(pair_ids, windows)
            membership = np.zeros((2, len(unique_indices)), np.bool_)
            membership[sides, shingle_ids] = True
            union_sizes = np.bincount(
                pair_ids[unique_indices], minlength=len(left_texts)
            )
            intersection_sizes = np.bincount(
                pair_ids[unique_indices[membership.all(axis=0)]],
                minlength=len(left_texts),
            )
            return pa.array(
                (union_sizes > 0)
                & (100 * intersection_sizes >= self.percent * union_sizes)
            )

        return make_text_udf(is_similar, "boolean")(left, right)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, concatenated in text order, and the count per text."""
    words = split_words(texts, WHITESPACE_TOKEN_PATTERN, lower=True)
    starts, windows = words.windows(shingle_words)
    unique_indices = np.sort(factorize_rows(words.text[starts], windows)[1])
    word_hashes = np.array(
        [*map(xxh3_64_intdigest, words.vocabulary), 0], np.uint64
    )  # The last entry is for NO_WORD
    return hash_rows(word_hashes[windows])[unique_indices], words.count_per_text(
        starts[unique_indices]
    )


def compute_signatures(
    hashes: np.ndarray,
    sizes: np.ndarray,
    initial_perm: np.ndarray,
    circulant_perm: np.ndarray,
) -> np.ndarray:
    """Return the MinHash signatures, with one row per shingle set."""
    shifts = sliding_window_view(
        circulant_perm, len(circulant_perm) - len(initial_perm) + 1
    )
    positions = initial_perm[hashes % np.uint64(len(initial_perm))].astype(np.int64)
    signatures = np.full(
        (len(sizes), shifts.shape[1]), len(initial_perm), circulant_perm.dtype
    )
    for signature, (start, end) in zip(
        signatures, pairwise([0, *np.cumsum(sizes).tolist()])
    ):
        for offset in range(start, end, SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                shifts[positions[offset : min(end, offset + SHINGLES_PER_BATCH)]].min(
                    axis=0
                ),
                out=signature,
            )
    return signatures
