"""Load shopping cart items and product reviews from write calls.

The store has no product table, so a product is considered known once it has been ordered. ``ids_up_to`` sets a
per-table upper bound on the customer and order ids used for validation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.constraints import between, required, satisfies, with_defaults
from orderloom.operators.id_sets import with_membership
from orderloom.operators.joins import unseen
from orderloom.operators.numbering import with_next_ids
from orderloom.schemas import STORE_CALLS
from orderloom.session import checkpoint
from orderloom.sources.counters import LAST_IDS, last_ids
from orderloom.sources.snapshots import Append, Snapshot
from orderloom.store.tables import (
    ANSWERS,
    CART_ITEMS,
    REJECTED_CALLS,
    REVIEWS,
    SCHEMAS,
    nameable_ids,
    read_table,
)

ADD_CART_ITEM = "add_cart_item"
ADD_REVIEW = "add_review"

CART_RULES = (required("customer_id"), required("product_id"))
REVIEW_RULES = (between("rating", 1, 5),)


def cart_calls_with_defaults(calls: DataFrame) -> DataFrame:
    """Return the cart calls, with ``quantity`` defaulting to 1 and ``added_at`` to the call time."""
    items = calls.to(STORE_CALLS).filter(F.col("op") == ADD_CART_ITEM)
    return with_defaults(items, {"quantity": F.lit(1), "added_at": F.col("called_at")})


def add_cart_items(
    spark: SparkSession,
    calls: DataFrame,
    location: str,
    ids_up_to: Mapping[str, int] | None = None,
) -> Snapshot:
    """Append the cart items that reference a known customer and product, and quarantine the rest."""
    items = cart_calls_with_defaults(calls)
    reason = F.when(~satisfies(CART_RULES), "missing_value")
    return _validate_and_append(
        Snapshot.latest(spark, location), items, CART_ITEMS, reason, ids_up_to
    )


def add_reviews(
    spark: SparkSession,
    calls: DataFrame,
    location: str,
    ids_up_to: Mapping[str, int] | None = None,
) -> Snapshot:
    """Append reviews, and quarantine those with a rating outside 1-5 or an unknown customer or product.

    Rating, customer and product are all optional.
    """
    reviews = calls.filter(F.col("op") == ADD_REVIEW)
    reason = F.when(~satisfies(REVIEW_RULES), "bad_rating")
    return _validate_and_append(
        Snapshot.latest(spark, location), reviews, REVIEWS, reason, ids_up_to
    )


def _validate_and_append(
    store: Snapshot,
    calls: DataFrame,
    table: str,
    reason: Column,
    ids_up_to: Mapping[str, int] | None,
) -> Snapshot:
    calls = checkpoint(unseen(calls.to(STORE_CALLS), read_table(store, ANSWERS), "seq"))
    if not (call_count := calls.count()):
        return store
    for parent in ("customer", "product"):
        known_ids = nameable_ids(store, parent, ids_up_to)
        calls = with_membership(
            calls,
            f"has_{parent}",
            f"{parent}_id",
            known_ids,
            row_id="seq",
            count=call_count,
        )
        reason = reason.when(
            F.col(f"{parent}_id").isNotNull() & ~F.col(f"has_{parent}"),
            f"unknown_{parent}",
        )
    validated = calls.withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull()
    )
    id_column = SCHEMAS[table].names[0]
    counters = last_ids(store, [table])
    results, counters[table] = with_next_ids(
        validated, id_column, counters.get(table, 0), F.col("accepted"), "seq"
    )
    writes = {
        table: Append(results.filter("accepted").to(SCHEMAS[table])),
        ANSWERS: Append(
            results.withColumnRenamed(id_column, "row_id").to(SCHEMAS[ANSWERS])
        ),
        REJECTED_CALLS: Append(
            results.filter("NOT accepted").to(SCHEMAS[REJECTED_CALLS])
        ),
    }
    return store.commit(writes, **{LAST_IDS: counters})
