"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, with map-side aggregation before the shuffle. The log probability
matrix has one row per language and a fixed number of columns, regardless of corpus size. It is broadcast, and each
batch of texts is scored against it as a sparse matrix.

Letters are lower-cased and all other characters are treated as spaces, so digits and markup symbols are not features.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import with_fields
from orderloom.llm.words import iter_batch_slices, make_text_udf

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 * 2**20

# N-grams are extracted in chunks of this many characters. A long text can span several chunks.
STRIDE = 2**16


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    log_priors: np.ndarray  # shape: (languages,)
    log_probabilities: np.ndarray  # shape: (languages, n-gram buckets)
    max_order: int


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_order: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the character n-grams of length 1 to ``max_order`` in all labelled rows.

    Duplicate rows are each counted. Languages whose texts are all null or have no letters are excluded, so the model
    may be empty. Raises ``ValueError`` before counting n-grams if the model would exceed ``MAX_MODEL_BYTES``
    (256 languages by default); reduce ``bucket_bits`` to fit more languages.
    """
    if max_order < 1 or not 1 <= bucket_bits <= 31 or smoothing <= 0:
        raise ValueError(
            "max_order and smoothing must be positive, and bucket_bits between 1 and 31"
        )
    training_df = docs.select(
        F.col(label).cast("string").alias("lang"), F.make_valid_utf8(text).alias("text")
    )
    training_df = training_df.dropna(subset="lang")
    max_languages = MAX_MODEL_BYTES // (4 << bucket_bits)
    doc_counts = dict(
        sorted(training_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit a model of {bucket_bits} bucket bits"
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_ngrams(batches, list(doc_counts), max_order, bucket_bits)

    partial_counts_df = training_df.mapInArrow(
        count_partition_ngrams, "language int, bucket int, n bigint"
    )
    ngram_counts = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    matrix = np.zeros((len(doc_counts), 1 << bucket_bits), np.float32)
    for batch in ngram_counts.to_batches():
        matrix[batch["language"].to_numpy(), batch["bucket"].to_numpy()] = batch[
            "n"
        ].to_numpy()
    has_ngrams = matrix.any(axis=1)
    matrix = matrix[has_ngrams] + smoothing
    priors = np.array(list(doc_counts.values()), np.float64)[has_ngrams]
    log_probabilities = np.log(matrix / matrix.sum(axis=1, keepdims=True))
    return LanguageModel(
        list(compress(doc_counts, has_ngrams)),
        np.log(priors / priors.sum()),
        log_probabilities,
        max_order,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior probability ``score``, using only the text column.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Duplicate rows are each scored, and an empty input gives an empty result.
    Long texts are not truncated. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = model.log_probabilities.shape[1].bit_length() - 1

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.tile(log_priors, (len(texts), 1))
        for row_indices, offsets, buckets in _iter_sparse_ngrams(
            texts, max_order, bucket_bits
        ):
            for language_id, log_probabilities in enumerate(broadcast_matrix.value):
                scores[row_indices, language_id] += np.add.reduceat(
                    log_probabilities.take(buckets).sum(axis=0), offsets, 0, float
                )
        predicted_ids = np.full(len(texts), len(log_priors))
        posterior = np.zeros(len(texts))
        if len(log_priors):
            has_letters = np.array(
                [any(map(str.isalpha, text or "")) for text in texts.to_pylist()],
                np.bool_,
            )
            predicted_ids[has_letters] = scores[has_letters].argmax(axis=1)
            posterior[has_letters] = 1 / np.exp(
                scores - scores.max(axis=1, keepdims=True)
            )[has_letters].sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(predicted_ids), posterior], ["lang_pred", "score"]
        )

    return with_fields(
        docs,
        make_text_udf(predict, "lang_pred string, score double")(
            F.make_valid_utf8(text)
        ),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    max_order: int,
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << bucket_bits, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for batch_slice in iter_batch_slices(texts):
                for _, _, buckets in _iter_sparse_ngrams(
                    texts[batch_slice], max_order, bucket_bits
                ):
                    counts_by_language[language] += np.bincount(
                        buckets.ravel(), minlength=1 << bucket_bits
                    )
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        language_ids = np.full_like(nonzero_buckets, languages.index(language))
        yield pa.record_batch(
            {
                "language": language_ids,
                "bucket": nonzero_buckets,
                "n": counts[nonzero_buckets],
            }
        )


def _iter_sparse_ngrams(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of the sparse text-by-bucket matrix as (text indices, start offset per text, bucket ids).

    The bucket ids have one row per n-gram order and cover the n-grams ending at a letter or at the space after a word.
    """
    padded = [" " * max_order + (text or "") + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_offsets = np.cumsum([0, *map(len, padded)])
    for chunk_start in range(max_order, len(code_points), STRIDE):
        letters = _normalize_letters(
            code_points[chunk_start - max_order : chunk_start + STRIDE]
        )
        ngram_ends = np.flatnonzero(letters[max_order:] | letters[max_order - 1 : -1])
        hashes = np.zeros(len(ngram_ends), np.uint32)
        buckets = np.empty((max_order, len(ngram_ends)), np.int64)
        for lag in range(max_order):
            hashes = (
                (hashes ^ (hashes >> 15))
                + letters[max_order - lag :].take(ngram_ends)
                + 1
            ) * np.uint32(0x9E3779B1)
            buckets[lag] = hashes >> (32 - bucket_bits)
        offsets = np.searchsorted(ngram_ends, text_offsets - chunk_start)
        row_indices = np.flatnonzero(np.diff(offsets))
        yield row_indices, offsets[row_indices], buckets


def _normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lower-case the code points of letters and combining marks, and map all others to 0."""
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), np.uint32)
    for character in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(character)[0] in "LM":
            lookup_table[ord(character)] = ord(character.lower()[0])
    return lookup_table.take(code_points)
