"""Detect and remove benchmark contamination in training documents.

Texts are normalised by lower-casing A-Z and dropping ASCII punctuation and whitespace. Every sequence of ``window``
words in an item is a benchmark n-gram; a shorter item is a single n-gram. A hash index of the n-grams is broadcast,
each document's windows are looked up in it, and every match is verified word by word. The corpus is not shuffled.

A benchmark of more than ``block_words`` words is split into blocks of that size. Each block is broadcast for a separate
scan, and the matches are joined back. The result is the same.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    hash_range_bucket,
    make_temp_column_names,
    stored,
    with_fields,
    with_running_total,
)
from orderloom.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    NO_WORD,
    TokenizedBatch,
    hash_rows,
    to_list_array,
    factorize_rows,
    concat_ranges,
    split_words,
    make_text_udf,
)
from orderloom.operators.joins import join_per_key

WINDOW_WORDS = 10

# Maximum number of benchmark words per broadcast. A block can exceed this by up to one item.
BLOCK_WORDS = 2_000_000

# Approximate broadcast size of one word. Items with longer words are sized by their byte length instead.
WORD_BYTES = 50


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` to each row of ``docs``.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``hit_words`` holds the zero-based positions of the words
    covered by any benchmark n-gram match. ``items`` holds the ids of the matched items, sorted as strings.

    Null and empty texts have no words in either input. Duplicate documents each get a result, and duplicate items
    count once. An item with a null id contributes to ``hit_words`` but not ``items``. An empty benchmark matches
    nothing, and empty ``docs`` give an empty result. Long texts are not truncated. Existing columns are preserved
    unless an output column has the same name.
    """
    (overlap_col,) = make_temp_column_names(docs, "overlap")
    return with_fields(
        _with_overlap(docs, overlap_col, benchmark, text, window, block_words),
        F.col(overlap_col),
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram, unchanged. Null and empty texts are retained."""
    (overlap_col,) = make_temp_column_names(docs, "overlap")
    annotated_df = _with_overlap(
        docs, overlap_col, benchmark, text, window, block_words
    )
    return annotated_df.filter(F.size(F.col(overlap_col).hit_words) == 0).drop(
        overlap_col
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Remove spans of matched words from each text without dropping rows. Null and unmatched texts are unchanged.

    ``removed_spans`` lists the spans as code point offsets into the original text, with exclusive ends.
    """
    overlap_col, cleaned_col = make_temp_column_names(docs, "overlap", "cut")
    hit_words = F.col(overlap_col).hit_words
    spans_type = "array<struct<start: int, end: int>>"
    remove_spans_udf = F.udf(
        _remove_matched_spans,
        f"struct<text: string, spans: {spans_type}>",
        useArrow=True,
    )
    annotated_df = _with_overlap(
        docs, overlap_col, benchmark, text, window, block_words
    )
    annotated_df = annotated_df.withColumn(
        cleaned_col,
        remove_spans_udf(F.when(F.size(hit_words) > 0, F.col(text)), hit_words),
    )
    output_columns = {
        text: F.coalesce(F.col(cleaned_col).text, text),
        "removed_spans": F.col(cleaned_col).spans,
    }
    return annotated_df.withColumns(output_columns).drop(overlap_col, cleaned_col)


def _with_overlap(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    text: str,
    window: int,
    block_words: int,
) -> DataFrame:
    if window < 1 or block_words < 1:
        raise ValueError("window and block_words must be positive")
    overlap_exprs = [
        _build_overlap_column(block, F.col(text), window)
        for block in _blocks(benchmark, block_words)
    ]
    annotated_df = docs.withColumn(name, overlap_exprs[0])
    if len(overlap_exprs) == 1:
        return annotated_df

    digest_col, extra_overlaps_col = make_temp_column_names(
        annotated_df, "digest", "further"
    )
    matches_df = reduce(
        DataFrame.union,
        [
            docs.select(F.sha2(text, 256).alias(digest_col), expr.alias(name))
            for expr in overlap_exprs[1:]
        ],
    )
    matches_df = matches_df.filter(F.size(F.col(name).hit_words) > 0).distinct()
    per_digest_df = matches_df.groupBy(digest_col).agg(
        F.collect_list(name).alias(extra_overlaps_col)
    )
    all_overlaps = F.array_append(
        F.coalesce(extra_overlaps_col, F.array()), F.col(name)
    )
    merged_fields = [
        F.sort_array(F.array_distinct(F.flatten(all_overlaps[f]))).alias(f)
        for f in ("hit_words", "items")
    ]
    joined_df = join_per_key(
        annotated_df.withColumn(digest_col, F.sha2(text, 256)),
        per_digest_df,
        [digest_col],
        "left",
    )
    return joined_df.withColumn(
        name, F.struct(F.col(name).n_words.alias("n_words"), *merged_fields)
    ).drop(digest_col, extra_overlaps_col)


def _blocks(benchmark: DataFrame, block_words: int) -> list[DataFrame]:
    """Split the benchmark into one or more blocks of about ``block_words`` words, dropping items without words."""
    item_id = F.col("item_id").cast("string")
    word_count = F.regexp_count("text", F.lit(ALPHANUMERIC_TOKEN_PATTERN))
    size = F.greatest(
        word_count,
        F.floor(F.octet_length(F.concat_ws("", item_id, "text")) / WORD_BYTES),
    )
    items_df = benchmark.filter(word_count > 0).select(
        item_id, "text", size.alias("size")
    )
    total_size = items_df.agg(F.sum("size")).first()[0] or 0
    if total_size <= block_words:
        return [items_df]
    item_hash = F.xxhash64("item_id", "text")
    items_df = stored(
        with_running_total(
            items_df,
            "before",
            F.col("size"),
            [],
            hash_range_bucket(item_hash, 1024),
            [item_hash],
        ),
        "benchmark",
    )
    block_starts = range(0, total_size, block_words)
    return [
        items_df.filter(F.col("before").between(start, start + block_words - 1))
        for start in block_starts
    ]


def _build_overlap_column(items: DataFrame, text: Column, window: int) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _build_ngram_index(items.select("item_id", "text").toArrow(), window)
    )
    return_type = "struct<n_words: bigint, hit_words: array<int>, items: array<string>>"
    return make_text_udf(
        lambda texts: _compute_batch_overlaps(texts, broadcast_index.value), return_type
    )(text)


def _build_ngram_index(items: pa.Table, window: int) -> dict:
    """Build an inverted index from each distinct n-gram to the items containing it, sorted by n-gram hash."""
    words = split_words(
        items["text"].combine_chunks(), ALPHANUMERIC_TOKEN_PATTERN, lower=True
    )
    starts, windows = words.windows(window)
    ngram_ids, unique_indices = factorize_rows(windows)
    lengths = (windows[unique_indices] != NO_WORD).sum(axis=1, dtype=np.int32)
    hashes = np.empty(len(unique_indices), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = hash_rows(
            windows[unique_indices[lengths == length], :length]
        )
    order = np.argsort(hashes)
    hash_filter = np.zeros(8 << len(hashes).bit_length(), np.bool_)
    hash_filter[hashes & np.uint64(len(hash_filter) - 1)] = True
    ngram_ranks = np.argsort(order)[ngram_ids]
    return {
        "vocabulary": {word: word_id for word_id, word in enumerate(words.vocabulary)},
        "word_ids": words.ids,
        "occupied": hash_filter,
        "hashes": hashes[order],
        "starts": starts[unique_indices[order]].astype(np.int32),
        "lengths": lengths[order],
        "distinct_lengths": np.unique(lengths),
        "holders": words.text[starts][np.argsort(ngram_ranks)],
        "holder_bounds": np.append(0, np.cumsum(np.bincount(ngram_ranks))).astype(
            np.int32
        ),
        "item_ids": items["item_id"].to_numpy(),
    }


def _compute_batch_overlaps(texts: pa.Array, index: dict) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC_TOKEN_PATTERN, lower=True)
    starts, ngram_ids = _find_ngram_matches(words, index)
    hit_mask = np.zeros(len(words.ids), np.bool_)
    for offset in range(max(index["distinct_lengths"], default=0)):
        hit_mask[starts[index["lengths"][ngram_ids] > offset] + offset] = True
    hit_positions = np.flatnonzero(hit_mask)
    hit_words = to_list_array(
        (hit_positions - words.bounds[words.text[hit_positions]]).astype(np.int32),
        words.count_per_text(hit_positions),
    )

    items = []
    posting_offsets = index["holder_bounds"]
    for matches in np.split(ngram_ids, np.searchsorted(starts, words.bounds[1:-1])):
        if len(matches):
            matches = np.unique(matches)
            matches = np.unique(
                index["holders"][
                    concat_ranges(
                        posting_offsets[matches],
                        posting_offsets[matches + 1] - posting_offsets[matches],
                    )
                ]
            )
        items.append(sorted(set(index["item_ids"][matches]) - {None}))
    columns = [words.counts, hit_words, pa.array(items, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "items"])


def _find_ngram_matches(
    words: TokenizedBatch, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and n-gram id of each benchmark match, sorted by ascending position."""
    get_word_id = index["vocabulary"].get
    word_ids = np.array(
        [get_word_id(word, NO_WORD) for word in words.vocabulary], np.int64
    )[words.ids]
    matches = [np.empty((2, 0), np.int64)]
    for length in index["distinct_lengths"][index["distinct_lengths"] <= len(word_ids)]:
        hashes = hash_rows(sliding_window_view(word_ids.view(np.uint64), length))
        starts = np.flatnonzero(
            index["occupied"][hashes & np.uint64(len(index["occupied"]) - 1)]
        )
        starts = starts[words.text[starts] == words.text[starts + length - 1]]
        left, right = (
            np.searchsorted(index["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        candidates = np.stack(
            [np.repeat(starts, right - left), concat_ranges(left, right - left)]
        )
        candidates = candidates[:, index["lengths"][candidates[1]] == length]
        for offset in range(length):
            candidates = candidates[
                :,
                word_ids[candidates[0] + offset]
                == index["word_ids"][index["starts"][candidates[1]] + offset],
            ]
        matches.append(candidates)
    starts, ngram_ids = np.concatenate(matches, axis=1)
    order = np.argsort(starts)
    return starts[order], ngram_ids[order]


def _remove_matched_spans(text: str | None, hit_words: list[int]) -> dict:
    if text is None:
        return {"text": None, "spans": []}
    hit_positions = set(hit_words)
    spans = []
    clean_segments = []
    cursor = 0
    for is_hit, run in groupby(
        enumerate(re.finditer(ALPHANUMERIC_TOKEN_PATTERN, text)),
        lambda word: word[0] in hit_positions,
    ):
        if is_hit:
            matches = [match for _, match in run]
            spans.append({"start": matches[0].start(), "end": matches[-1].end()})
            clean_segments.append(text[cursor : matches[0].start()])
            cursor = matches[-1].end()
    return {"text": "".join(clean_segments) + text[cursor:], "spans": spans}
