"""Find and redact email addresses, IPv4 addresses, card numbers and phone numbers, also when they are disguised.

Each text is searched as it stands. Then transducers undo homoglyphs, spelled digits and at and dot disguises, the
plain text is searched again, and those spans are mapped back to the original characters. It is one scan without a
shuffle, and every search takes time in proportion to the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import spare_names
from orderloom.llm.transducers import (
    CUES,
    Transducer,
    normalise,
    source_span,
    standard_transducers,
)

KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
SPAN_FIELDS = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

Span = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: the spans of each text, ordered by start, then by kind as in ``KINDS``.

    Offsets count code points of the original text, and ends are exclusive. ``disguised`` marks the spans that only
    the normalised text shows. Spans may overlap. Null and empty texts have none; repeated rows are each answered.
    An empty table stays empty. Long texts are read whole, and all columns but one named ``personal_data`` stay.
    """
    return docs.withColumn("personal_data", _scan(text, redacting=False).spans)


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """As ``find_personal_data``, and replace each span in the text by its kind, such as ``[EMAIL]``.

    Overlapping spans become one marker, that of the first. Texts without a span, also null, stay as they are.
    """
    (name,) = spare_names(docs, "scan")
    found = F.col(name)
    scanned = docs.withColumn(name, _scan(text, redacting=True))
    return scanned.withColumns(
        {text: F.coalesce(found.redacted, text), "personal_data": found.spans}
    ).drop(name)


def spans_of(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """The plain and the disguised identifiers of one text."""
    spans = dict.fromkeys(_identifiers(text), False)
    plain, trail = normalise(text, transducers)
    if plain != text:
        for kind, start, end in _identifiers(plain):
            # Without letters in its last label, "10 @ 2.50" would pass for an address.
            if kind != "email" or plain[end - 2 : end].isalpha():
                spans.setdefault((kind, *source_span(start, end, trail)), True)
    ordered = sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    return [(*span, spans[span]) for span in ordered]


def _scan(text: str, redacting: bool) -> Column:
    transducers = standard_transducers()

    def scan(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, CUES)
        ).to_pylist():
            original = texts[row].as_py()
            spans[row] = spans_of(original, transducers)
            if redacting and spans[row]:
                redacted[row] = _redacted(original, spans[row])
        columns = [
            pa.array(spans, pa.list_(SPAN_FIELDS)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    return F.arrow_udf(scan, f"struct<spans: {SPANS}, redacted: string>")(
        F.make_valid_utf8(text)
    )


def _identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    # Addresses are found from their @ backwards. A search from the front is quadratic in a long word without one.
    free = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = free + len(text[free : domain.start()].rstrip(EMAIL_LOCAL_CHARACTERS))
        if start < domain.start():
            yield "email", start, domain.end()
        free = domain.end() if start < domain.start() else domain.start()
    for kind, pattern, valid in (
        ("ip", IP, _is_ip),
        ("card", CARD, _is_card),
        ("phone", PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span()) for match in pattern.finditer(text) if valid(match[0])
        )


def _is_ip(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _redacted(text: str, spans: Sequence[Span]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]
