"""Brute-force reference implementations of the corpus operators, processing one text or pair at a time."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def overlap(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, list[int], list[str]]:
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = re.findall(word_pattern, lower(text))
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = re.findall(word_pattern, lower(item))
        ngram_size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def find_plain_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(match: str) -> bool:
        weighted_digits = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    pii_rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(match),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (pii_type, *m.span())
        for pii_type, pattern, is_valid in pii_rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> dict[str, int]:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_dup_lines": sum(line in lines[:index] for index, line in enumerate(lines)),
    }


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label < max_label
            else labels
        )
    return labels


def near_duplicate_components(texts: list[str | None]) -> list[int]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return label_connected_components(len(texts), edges)
