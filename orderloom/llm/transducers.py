"""Text transducers that normalise obfuscated identifiers and track offsets back to the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

# The names of 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
REPEATS = {"double": 2, "triple": 3}

# Cyrillic letters, Greek letters and punctuation that resemble ASCII but that Unicode normalisation does not map to it.
HOMOGLYPHS = {
    "асԁеһіјорԛѕԝху": "acdehijopqswxy",
    "АВСЕНІЈКМОРЅТХУ": "ABCEHIJKMOPSTXY",
    "αικορυν": "aikopuv",
    "ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ": "ABEHIKMNOPTXYZ",
    "‐‑‒–−。｡": "-----..",
}

# The soft hyphen, zero-width characters and directional marks.
INVISIBLE_CHARS = r"\xad\u200b-\u200f\u202a-\u202e\u2060-\u2069\ufeff"

# Marks that modify the preceding character: combining accents and strokes, keycaps and variation selectors.
COMBINING_MARKS = r"\u0300-\u036f\u20d0-\u20f0\ufe00-\ufe0f"

# Accented Latin letters are common in prose, so they are treated as homoglyphs only in words containing an @.
ACCENTED_CODE_POINTS = range(0xC0, 0x250)
EMAIL_CONTEXT_PATTERN = r"(?-i:[\xc0-\u024f](?=[^\s@]{0,63}@)|@[^\s@]+)"

DIGIT_NAME_PATTERN = f"(?:(?:{'|'.join(REPEATS)}) )?(?:{'|'.join(DIGITS)})"
BRACKETED_TEMPLATE = r" {0,3}[\[({<] {0,3}(?:%s) {0,3}[\])}>] {0,3}"
OBFUSCATED_AT_PATTERN = (
    BRACKETED_TEMPLATE % "at|@|ät|arroba|arobase"
    + "|_at_| -at- |&#0?64;|&#x40;|&commat;|%40| @ "
)
OBFUSCATED_DOT_PATTERN = (
    BRACKETED_TEMPLATE % r"dot|\.|punkt|point|punto"
    + "|_dot_| ?-dot- ?|&#0?46;|&#x2e;|&period;| dot "
)
SPACED_DOT_PATTERN = r"(?-i: \. (?=[a-z0-9]))"

# A dot between spaces also ends sentences in tokenised text, so it indicates obfuscation only before a common TLD.
UNAMBIGUOUS_DOT_PATTERN = rf"{OBFUSCATED_DOT_PATTERN}| \. (?:com|org|net|edu|gov)\b"

# A bare "at" is common in prose, as in "look at example.com". Match it only before a domain whose dot is also
# obfuscated, or in upper case between lower-case words.
BARE_AT_PATTERN = (
    rf"(?: at |-at-)(?!(?:the|an?|this|that) )(?=[a-z0-9.-]{{1,63}}(?:{UNAMBIGUOUS_DOT_PATTERN}))"
    r"|(?-i:(?<=[a-z0-9]) AT (?=[a-z]))"
)

# Every identifier contains a digit or an @, plain or obfuscated, so texts that do not match can be skipped.
PII_PREFILTER_PATTERN = rf"(?i)[0-9@]|[^\x00-\x7f\xc0-\xff]|\b{DIGIT_NAME_PATTERN}\b|{OBFUSCATED_AT_PATTERN}|{UNAMBIGUOUS_DOT_PATTERN}|(?-i: AT )"

# A replacement that changed the text length, as (output_start, output_end, input_start, input_end).
Edit = tuple[int, int, int, int]


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of ``pattern`` with the result of calling ``rewrite`` on it."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            output = self.rewrite(match[0])
            if len(output) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


def build_default_transducers() -> list[Transducer]:
    """Build the default chain: invisible characters, homoglyphs, at signs, dots, spelled digits, plus, then accents."""
    homoglyphs = _build_homoglyph_table()
    base_letters = {
        code: unicodedata.normalize("NFD", chr(code))[0]
        for code in ACCENTED_CODE_POINTS
    }
    rules = [
        (f"(?-i:[{INVISIBLE_CHARS}{COMBINING_MARKS}]+)", lambda _: ""),
        (r"(?-i:[^\x00-\x7f\xc0-\xff]+)", lambda run: run.translate(homoglyphs)),
        (f"{OBFUSCATED_AT_PATTERN}|{BARE_AT_PATTERN}", lambda _: "@"),
        (f"{OBFUSCATED_DOT_PATTERN}|{SPACED_DOT_PATTERN}", lambda _: "."),
        (
            rf"\b{DIGIT_NAME_PATTERN}\b(?:(?:, |[ -]){DIGIT_NAME_PATTERN}\b)*+",
            _parse_spelled_digits,
        ),
        (r"\bplus ?(?=[0-9])", lambda _: "+"),
        (EMAIL_CONTEXT_PATTERN, lambda run: run.translate(base_letters)),
    ]
    return [
        Transducer(re.compile(pattern, re.IGNORECASE), rewrite)
        for pattern, rewrite in rules
    ]


def normalise(
    text: str, transducers: Sequence[Transducer]
) -> tuple[str, list[list[Edit]]]:
    """Apply the transducers in order and return the normalised text with each transducer's edits."""
    edit_history = []
    for transducer in transducers:
        text, edits = transducer.run(text)
        edit_history.append(edits)
    return text, edit_history


def map_span_to_source(
    start: int, end: int, edit_history: Sequence[list[Edit]]
) -> tuple[int, int]:
    """Map a span of the normalised text back to its offsets in the original text."""
    for edits in reversed(edit_history):
        start = _map_position_to_source(start, edits)[0]
        end = _map_position_to_source(end - 1, edits)[1]
    return start, end


def _map_position_to_source(position: int, edits: list[Edit]) -> tuple[int, int]:
    n_prior_edits = bisect_right(edits, position, key=lambda edit: edit[0])
    _, output_end, input_start, input_end = (
        edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0, 0)
    )
    if position < output_end:
        return input_start, input_end
    source_position = input_end + position - output_end
    return source_position, source_position + 1


def _parse_spelled_digits(run: str) -> str:
    tokens = re.split("[, -]+", run.lower())
    if tokens in (
        ["un"],
        ["oh"],
    ):  # On their own these are an article and an exclamation, not digits.
        return run
    return "".join(
        DIGITS.get(token, "") * REPEATS.get(previous, 1)
        for previous, token in pairwise(["", *tokens])
    )


def _build_homoglyph_table() -> dict[int, str]:
    """Build a table mapping homoglyphs, Unicode digits and characters with a one-character ASCII NFKC form to ASCII."""
    table = {
        ord(glyph): replacement
        for glyphs, replacements in HOMOGLYPHS.items()
        for glyph, replacement in zip(glyphs, replacements, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        replacement = str(
            unicodedata.digit(character, unicodedata.normalize("NFKC", character))
        )
        if len(replacement) == 1 and replacement.isascii():
            table[ord(character)] = replacement
    return table
