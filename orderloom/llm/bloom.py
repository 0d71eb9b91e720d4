"""Bloom filter cascades: exact membership tests over a known universe of keys, as a column expression.

Level 0 encodes the member keys. Level 1 encodes level 0's false positives from the universe, level 2 encodes level 1's
false positives from the members, and so on until a level has no false positives (Larisch et al., "CRLite", 2017).
A key is a member if the first level that rejects it has an odd depth. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import stored

MAX_CASCADE_BYTES = 32 * 2**20

# Hash probes per key, giving a level a false positive rate of 1 in 2 ** PROBES.
PROBES = 7

# Tasks assemble a level in pages of this many 64-bit words, so collecting it takes no more memory than its own size.
PAGE_WORDS = 4096


class CascadeTooLargeError(Exception):
    """Raised when the cascade would exceed the size limit for sending it to every task."""


@dataclass(frozen=True)
class BloomFilterLevel:
    depth: int
    probes: int
    bits: bytes

    def accepts(self, key: Column) -> Column:
        def is_bit_set(key_hash: Column, probe: Column) -> Column:
            position = _bit_position(key_hash, probe, len(self.bits))
            byte = F.substring(
                F.lit(self.bits), (F.shiftright(position, 3) + 1).cast("int"), 1
            )
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"),
                    (7 - position % 8).cast("int"),
                )
                == 1
            )

        # Bind the hash through a single-element array so that it is computed once per key, not once per probe.
        probes = F.lit(list(range(self.probes)))
        hashes = F.array(_hash_key(key, self.depth))
        return F.forall(
            hashes,
            lambda key_hash: F.forall(
                probes, lambda probe: is_bit_set(key_hash, probe)
            ),
        )


def contains(cascade: Sequence[BloomFilterLevel], key: Column) -> Column:
    """Check whether ``key`` is a member. The key must belong to the cascade's universe."""
    return reduce(
        lambda acc, level: level.accepts(key) & ~acc, reversed(cascade), F.lit(False)
    )


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> list[BloomFilterLevel]:
    """Build a cascade from two DataFrames with a ``key`` column (duplicates allowed), scanning the universe once.

    ``universe_size`` is an upper estimate used only to size level 0, which is tuned to yield about as many false
    positives as there are members. The cascade therefore grows with the member count, and only logarithmically with the
    universe. Each level's size is checked before it is built, and each is tested only against the unresolved keys.
    """
    cascade: list[BloomFilterLevel] = []
    positives = members.select("key")
    negatives = universe.select("key")
    while num_keys := positives.count():
        num_probes = (
            PROBES if cascade else max(PROBES, (universe_size // num_keys).bit_length())
        )
        size_bytes = 8 * math.ceil(num_keys * num_probes / math.log(2) / 64)
        if size_bytes + sum(len(level.bits) for level in cascade) > max_bytes:
            raise CascadeTooLargeError(f"the cascade needs more than {max_bytes} bytes")
        level = _build_level(positives, len(cascade), num_probes, size_bytes)
        cascade.append(level)
        false_hits = negatives.filter(level.accepts(F.col("key")))
        if level.depth == 0:
            tagged = false_hits.withColumn("listed", F.lit(False)).union(
                positives.withColumn("listed", F.lit(True))
            )
            false_hits = (
                tagged.groupBy("key")
                .agg(F.max("listed").alias("listed"))
                .filter("NOT listed")
                .select("key")
            )
        positives, negatives = stored(false_hits, "false-positives"), positives
    return cascade


def _hash_key(key: Column, depth: int) -> Column:
    return F.xxhash64(F.lit(depth), key)


def _bit_position(key_hash: Column, probe: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(probe, key_hash), F.lit(8 * size))


def _build_level(
    keys: DataFrame, depth: int, num_probes: int, size: int
) -> BloomFilterLevel:
    """Build a Bloom filter of ``size`` bytes from ``keys``. Bit 0 is the most significant bit of the first byte."""
    hashes = keys.select(_hash_key(F.col("key"), depth).alias("hashed"))
    positions = F.explode(
        F.array(
            [
                _bit_position(F.col("hashed"), F.lit(probe), size)
                for probe in range(num_probes)
            ]
        )
    )
    masks = hashes.select(positions).selectExpr(
        "col DIV 64 AS at", "shiftleft(1L, int(63 - col % 64)) AS bit"
    )
    zero_words = keys.sparkSession.range(size // 8).selectExpr("id AS at", "0L AS bit")
    words = (
        masks.union(zero_words)
        .groupBy("at")
        .agg(F.lpad(F.hex(F.bit_or("bit")), 16, "0").alias("digits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("at", "digits"))).digits
    pages = words.groupBy(F.expr(f"at DIV {PAGE_WORDS}")).agg(
        F.unhex(F.array_join(sorted_words, ""))
    )
    return BloomFilterLevel(
        depth, num_probes, b"".join(page for _, page in sorted(pages.collect()))
    )
