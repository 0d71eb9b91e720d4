"""Allow or block URLs using rules and a domain blocklist, with built-in DataFrame functions and no join.

Each URL yields a few lookup keys: a host suffix paired with a path prefix, at the lengths that occur in the lists.
A Bloom filter cascade built over all keys in the corpus then provides an exact membership test. Pages are never
shuffled, so host skew adds no cost.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bloom import (
    MAX_CASCADE_BYTES,
    CascadeTooLargeError,
    build_cascade,
    contains,
)
from orderloom.llm.frames import make_temp_column_names, stored
from orderloom.operators.joins import join_per_key

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url_col: str = "url",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match wins, and block wins ties. If no rule matches, ``rule`` is
    null and the URL is blocked if its host or a parent domain appears in the ``host`` column of ``blocklist``.
    Blocklist matching ignores user info, ports and trailing dots.

    The host follows the first ``://``, with A-Z lowercased; the path ends before ``?`` or ``#``. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Duplicate pages each get a verdict. Entries with no
    host or an unknown verdict are ignored, a null path is treated as empty, and empty lists allow everything. Long
    URLs are not truncated, and empty input gives empty output. Other columns are preserved unless they share a name
    with an added column.

    ``pages`` is read twice and must not change between reads: the cascade is exact only for the keys it was built on.
    Lists that exceed ``max_cascade_bytes`` (roughly ten million entries) fall back to a join with the same result.
    """
    (match_col,) = make_temp_column_names(pages, "match")
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    rule_keys = stored(_build_rule_keys(rules, blocklist), "listed-keys")
    keys, keys_per_url = _build_lookup_keys(rule_keys)
    try:
        corpus_keys = parsed.select(F.explode(keys).alias("key"))
        cascade = build_cascade(
            rule_keys, corpus_keys, pages.count() * keys_per_url, max_cascade_bytes
        )
        matched = parsed.withColumn(
            match_col, F.array_max(F.filter(keys, lambda key: contains(cascade, key)))
        )
    except CascadeTooLargeError:
        hits = (
            parsed.select("host", "path")
            .distinct()
            .withColumn("key", F.explode(keys))
            .join(rule_keys, "key")
        )
        best_hits = hits.groupBy(
            F.struct("host", "path").alias(f"{match_col}_for")
        ).agg(F.max("key").alias(match_col))
        keyed_pages = parsed.withColumn(f"{match_col}_for", F.struct("host", "path"))
        matched = join_per_key(
            keyed_pages, best_hits, [f"{match_col}_for"], "left"
        ).drop(f"{match_col}_for")
    match = F.col(match_col)
    rule = F.when(match.is_rule, F.concat(match.host, match.path))
    return matched.withColumns(
        {"rule": rule, "verdict": F.coalesce(match.verdict, F.lit("allow"))}
    ).drop(match_col)


def _lower_ascii(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_domain(host: Column) -> Column:
    """Strip the user info, port and trailing dots from a host."""
    return F.rtrim(
        F.regexp_replace(F.substring_index(host, "@", -1), r":[0-9]*\z", ""), F.lit(".")
    )


def _key(is_rule: Column, verdict: Column, host: Column, path: Column) -> Column:
    """Build a key struct that sorts by precedence, so a URL's largest matching key determines its verdict."""
    length = F.length(host) + F.length(path)
    fields = {
        "is_rule": is_rule,
        "length": length,
        "verdict": verdict,
        "host": host,
        "path": path,
    }
    return F.struct([value.alias(name) for name, value in fields.items()])


def _build_rule_keys(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    keys = rules.select(
        _key(F.lit(True), F.col("verdict"), host, F.coalesce("path", F.lit(""))).alias(
            "key"
        )
    )
    if blocklist is not None:
        keys = keys.union(
            blocklist.select(
                _key(F.lit(False), F.lit("block"), _extract_domain(host), F.lit(""))
            )
        )
    return keys.filter(
        (F.col("key.host") != "") & F.col("key.verdict").isin("allow", "block")
    )


def _build_lookup_keys(rule_keys: DataFrame) -> tuple[Column, int]:
    """Return an array expression of a URL's lookup keys, and the maximum number of keys per URL.

    A URL gets one key for each shape in ``rule_keys`` that its path is long enough for. A shape combines the entry
    type, verdict, host label count and path length, so even a long list has few distinct shapes.
    """
    label_count = F.size(F.split("key.host", r"\.")).alias("labels")
    path_len = F.length("key.path").alias("characters")
    shapes_df = rule_keys.select(
        "key.is_rule", "key.verdict", label_count, path_len
    ).distinct()
    shapes = [shape.asDict() for shape in shapes_df.collect()]

    def build_key(shape: Column) -> Column:
        host = F.when(shape.is_rule, F.col("host")).otherwise(
            _extract_domain(F.col("host"))
        )
        suffix = F.call_function("substring_index", host, F.lit("."), -shape.labels)
        return _key(
            shape.is_rule,
            shape.verdict,
            suffix,
            F.substring("path", 1, shape.characters),
        )

    shapes_lit = F.from_json(
        F.lit(json.dumps(shapes)), f"array<{shapes_df.schema.simpleString()}>"
    )
    return F.transform(
        F.filter(shapes_lit, lambda shape: shape.characters <= F.length("path")),
        build_key,
    ), len(shapes)
