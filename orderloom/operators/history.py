"""SCD Type 2 history: a change to the tracked attribute closes a dimension member's version and opens the next.

A batch of changes is evaluated at once, with the same result as applying them sequentially in ``seq``
order. This works because a member's state before any change can be derived from two running aggregates over its
earlier rows: its initial state (the stored version, or else the first valid add) and its last valid update.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.numbering import with_next_ids
from orderloom.operators.timelines import Timelines
from orderloom.session import checkpoint


@dataclass(frozen=True)
class Scd2Config:
    """The business key, the tracked attribute that triggers a new version, and the attributes carried forward."""

    key: str
    tracked: str
    carried: tuple[str, ...]


@dataclass(frozen=True)
class Scd2Result:
    """The result of applying a batch of changes to a dimension.

    ``outcomes`` labels every change as 'applied', 'unchanged', 'exists', 'unknown' or 'invalid'.
    ``versions`` contains the new versions and the stored versions they close. ``last_id`` is the last ID assigned.
    """

    outcomes: DataFrame
    versions: DataFrame
    last_id: int


def get_latest_versions(versions: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the latest version for each key according to the ``order_by`` columns."""
    return (
        versions.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(*order_by)).alias("version"))
        .select("version.*")
    )


def get_current_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the current version for each key, choosing the highest ID if there are several."""
    return get_latest_versions(versions.filter("is_current"), key, "id")


def apply_scd2_changes(
    current: DataFrame,
    changes: DataFrame,
    config: Scd2Config,
    timelines: Timelines,
    last_id: int,
    rolled_back: DataFrame | None = None,
) -> Scd2Result:
    """Apply adds and updates to ``current``, which holds one version per member active before the changes.

    Each change has a unique ``seq``, ``called_at``, the key and attributes, ``is_add`` and ``is_valid``.
    A version's ``from_seq`` and ``to_seq`` identify the changes that opened and closed it. New versions get the
    IDs after ``last_id``, in ``seq`` order. ``timelines`` is keyed by the business key and ordered by ``seq``.

    To replay a range of history, end it with a change marked ``only_closes``, whose own version is not written.
    A recreated version that matches one in ``rolled_back`` keeps its original ID.
    """
    key = config.key
    tracked = config.tracked
    carried = config.carried
    stored = current.select(key, tracked, *carried, "id", "start_date", "from_seq")
    classified = checkpoint(
        _classify_changes(
            changes.unionByName(stored, allowMissingColumns=True), config, timelines
        )
    )

    is_stored = F.col("seq").isNull()
    next_change = F.col("_following")
    intervals = timelines.with_running(
        classified.filter(is_stored | (F.col("outcome") == "applied")),
        backwards=True,
        _following=(F.min, F.struct("seq", "called_at")),
    )
    version_cols = {
        **{
            name: F.when(~F.col("is_add"), F.col("_origin")[name]).otherwise(
                F.col(name)
            )
            for name in carried
        },
        "start_date": F.coalesce("called_at", "start_date"),
        "from_seq": F.coalesce("seq", "from_seq"),
        "end_date": next_change["called_at"],
        "to_seq": next_change["seq"],
        "is_current": next_change.isNull(),
    }
    should_write = F.when(is_stored, next_change.isNotNull()).otherwise(
        ~F.col("only_closes")
    )
    versions = (
        intervals.filter(should_write)
        .withColumns(version_cols)
        .to(current.schema.toNullable())
    )
    if rolled_back is not None:
        version_key = F.struct("from_seq", *carried)
        old_ids = rolled_back.select(
            version_key.alias("_identity"), F.col("id").alias("_old_id")
        )
        versions = versions.join(old_ids, version_key == F.col("_identity"), "left")
        versions = versions.withColumn("id", F.coalesce("id", "_old_id")).select(
            current.columns
        )
    is_new = F.col("id").isNull()
    numbered, last_id = with_next_ids(
        versions, "_next_id", last_id, is_new, "from_seq", "id", about=timelines.count
    )
    return Scd2Result(
        outcomes=classified.filter(~is_stored).select(*changes.columns, "outcome"),
        versions=numbered.withColumn("id", F.coalesce("id", "_next_id")).drop(
            "_next_id"
        ),
        last_id=last_id,
    )


def _classify_changes(
    events: DataFrame, config: Scd2Config, timelines: Timelines
) -> DataFrame:
    """Add each change's ``outcome`` and ``_origin``, the initial state that supplies its member's attributes."""
    tracked = config.tracked
    is_add = F.col("is_add")
    is_valid = F.col("is_valid")
    is_origin_candidate = F.col("seq").isNull() | (is_add & is_valid)
    with_prior_state = timelines.with_running(
        events,
        _origin=(
            F.min,
            F.when(is_origin_candidate, F.struct("seq", tracked, *config.carried)),
        ),
        _update=(F.max, F.when(~is_add & is_valid, F.struct("seq", tracked))),
    )
    origin = F.col("_origin")
    # Updates before the member's first add were rejected, so they do not affect the current value.
    current_value = F.greatest(
        F.struct("_origin.seq", f"_origin.{tracked}"), "_update"
    )[tracked]
    outcome = (
        F.when(is_add & origin.isNotNull(), "exists")
        .when(~is_add & origin.isNull(), "unknown")
        .when(~is_add & current_value.eqNullSafe(F.col(tracked)), "unchanged")
        .when(~is_valid, "invalid")
        .otherwise("applied")
    )
    return with_prior_state.withColumn("outcome", outcome).drop("_update")
