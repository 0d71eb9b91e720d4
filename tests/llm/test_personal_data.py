import random

import pytest

from orderloom.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from orderloom.llm.transducers import build_default_transducers
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import collect_rows

TRANSDUCERS = build_default_transducers()

# All addresses and numbers in this file are synthetic test data.
OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann dot lee at mail dot example dot org"),
    ("email", "ann(AT)example.org"),
    ("email", "ann AT example.org"),
    ("email", "ann  [ at ]  example -dot- org"),
    ("email", "ann-at-example-dot-org"),
    ("email", "ann @ mail . example . test"),
    ("email", "ann at example . org"),
    ("email", "ann&#64;example&#46;org"),
    ("email", "ann＠example．org"),
    ("email", "аnn@еxаmplе.оrg"),
    ("email", "a\u200bnn@exam\xadple.org"),
    ("email", "ann\u202e@\u202cexample.org"),
    ("email", "a\u0336n\u0336n\u0336@\u0336example.org"),
    ("email", "rené@exämple.org"),
    ("email", "rene\u0301 [at] example.org"),
    ("ip", "❶❾❷.⓿.❷.❼"),
    ("phone", "+1 5\ufe0f\u20e35\ufe0f\u20e35\ufe0f\u20e3 010 4499"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "١٩٢.٠.٢.٧"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "𝟒𝟏𝟏𝟏 one one one one 1111–1111"),
    ("phone", "plus one five five five zero one zero four four nine nine"),
    ("phone", "+1 triple five, oh one oh, double four nine nine"),
    ("phone", "+vier neun FÜNF fünf fünf null eins null vier vier"),
]
NON_PII_TEXTS = [
    "Have a look at example.org, or meet us at the dot com fair at nine.",
    "we met at noon . then she left for stay-at-home.org",
    "un deux trois, one or two of them",
    "ten crates @ 2.50 each",
    "four one one one one one one one one one one one one one one two",
    "version 1.2.3.400",
    "Привет, мир.",
    "déjà vu à l'été, écrit @ midi",
]


@pytest.mark.parametrize(("kind", "disguised"), OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguised):
    prefix = "😀 zero\u200b width, six [dot] seven: "
    assert find_pii_spans(f"{prefix}{disguised}; then", TRANSDUCERS) == [
        (kind, len(prefix), len(prefix + disguised), True)
    ]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_spans(text):
    assert find_pii_spans(text, TRANSDUCERS) == []


def test_unobfuscated_spans_match_brute_force():
    rng = random.Random(2)
    fragments = [
        *"@@..+- ()a_%0159é",
        "255",
        "256",
        "007",
        "1.2",
        "b.c",
        "4111 1111",
        "1111 1111",
        "+1 555",
        " at ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 16)))
        plain_spans = [
            span[:3] for span in find_pii_spans(text, TRANSDUCERS) if not span[3]
        ]
        assert plain_spans == brute_force.find_plain_pii_spans(text), text


def test_scan_does_not_skip_texts_containing_pii(spark):
    long_texts = [
        fragment * 100_000 + " ann@example.org"
        for fragment in ("a", "é", "7", "7 ", "+7(", "a@", "one ", "x at ")
    ]
    texts = [
        *(text for _, text in OBFUSCATED_PII),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *long_texts,
        long_texts[0],
    ]
    result = find_personal_data(documents(spark, texts)).orderBy("doc_id")
    assert collect_rows(result, "personal_data") == [
        (find_pii_spans(text or "", TRANSDUCERS),) for text in texts
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    texts = ["é ann dot lee@example.org, 192.0.2.7.", "nothing", None]
    redacted = (
        redact_personal_data(
            with_colliding_columns(documents(spark, texts), "personal_data")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == ["é [EMAIL], [IP].", "nothing", None]
    assert redacted[0].personal_data == [
        ("email", 2, 25, True),
        ("email", 10, 25, False),
        ("ip", 27, 36, False),
    ]
    assert_colliding_columns_preserved(redacted)


def test_email_with_accents_is_fully_redacted(spark):
    redacted = redact_personal_data(
        documents(spark, ["Grüße an jürgen.müller@example.org!"])
    )
    assert collect_rows(redacted, "text") == [("Grüße an [EMAIL]!",)]


def test_empty_input(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
