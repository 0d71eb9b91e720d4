import math
import re
from collections import Counter

import pytest

from orderloom.llm.language import STRIDE, identify_language, train_language_model
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import collect_rows, table

EXAMPLES = [
    ("the cat sat with the other cats", "en"),
    ("Where is the weather?", "en"),
    ("Die Katze sitzt schön", "de"),
]
INVALID_EXAMPLES = [("le chat", None), (None, "de"), ("12 34", "fr")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(
            spark, "text string, lang string", EXAMPLES + INVALID_EXAMPLES
        ).repartition(2)
    )


def predict_languages(spark, model, texts):
    return collect_rows(
        identify_language(documents(spark, texts), model).orderBy("doc_id"),
        "lang_pred",
        "score",
    )


def extract_ngrams(text):
    padded_text = "    " + re.sub(r"[\W\d_]", " ", text.lower()) + " "
    end_offsets = [
        end
        for end in range(5, len(padded_text) + 1)
        if padded_text[end - 2 : end] != "  "
    ]
    return [
        padded_text[end - ngram_size : end]
        for end in end_offsets
        for ngram_size in range(1, 5)
    ]


def test_posteriors_match_naive_bayes_without_hashing(spark, model):
    texts = ["a", "TE", "ö-c", "s, 1 s"]
    expected = []
    for text in texts:
        likelihoods = {}
        for language in ("de", "en"):
            ngram_counts = Counter(
                ngram
                for example, label in EXAMPLES
                if label == language
                for ngram in extract_ngrams(example)
            )
            likelihoods[language] = math.prod(
                (ngram_counts[ngram] + 0.1) / (ngram_counts.total() + 0.1 * 2**17)
                for ngram in extract_ngrams(text)
            )
        expected.append(
            (
                max(likelihoods, key=likelihoods.get),
                pytest.approx(
                    max(likelihoods.values()) / sum(likelihoods.values()), abs=1e-4
                ),
            )
        )
    assert (
        model.languages == ["de", "en"]
        and predict_languages(spark, model, texts) == expected
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    german_with_english_prefix = "the " * STRIDE + "Katze sitzt schön " * STRIDE
    texts = [
        None,
        "",
        " 12 ! 😀 ́",
        german_with_english_prefix,
        german_with_english_prefix,
        "." * 3 * STRIDE + "the weather with the cats",
    ]
    assert predict_languages(spark, model, texts) == [
        *[("und", 0)] * 3,
        ("de", 1),
        ("de", 1),
        ("en", 1),
    ]


def test_breaks_ties_alphabetically_and_preserves_other_columns(spark):
    tied_model = train_language_model(
        table(spark, "text string, lang string", [("same", "b"), ("same", "a")])
    )
    rows = identify_language(
        with_colliding_columns(documents(spark, ["same"]), "lang", "SCORE"), tied_model
    ).collect()
    assert (rows[0].lang_pred, rows[0].score) == ("a", 0.5)
    assert_colliding_columns_preserved(rows, "lang")


def test_handles_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    untrained_model = train_language_model(table(spark, "text string, lang string", []))
    assert predict_languages(spark, untrained_model, ["text"]) == [("und", 0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="do not fit"):
        train_language_model(
            spark.range(300).selectExpr("'text' AS text", "id AS lang")
        )
