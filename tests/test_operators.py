import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.operators import constraints
from orderloom.operators.id_sets import (
    build_id_filter,
    build_id_bitmap,
    with_membership,
)
from orderloom.operators.joins import (
    broadcast_if_small,
    join_per_key,
    semi_join,
    salted_lookup,
    unseen,
)
from orderloom.operators.merge import upsert
from orderloom.operators.numbering import with_row_number, with_rank
from orderloom.operators.timelines import Timelines
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    table,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def make_skewed_events(count, seed):
    """Generate (key, seq, value) rows where one hot key has about half of the rows and most values are null."""
    rng = random.Random(seed)
    keys = ["hot"] * 30 + [None] * 10 + ["", *"abcdefghijklmnopqrs"]
    values = [None] * 30 + list(range(-3, 4))
    return [
        (rng.choice(keys), seq, rng.choice(values))
        for seq in rng.sample(range(-count, 10 * count), count)
    ]


def test_hot_key_is_split_into_balanced_slices(spark):
    events_df = table(
        spark, "key string, seq bigint, value bigint", make_skewed_events(2000, seed=1)
    )
    events_df = events_df.union(
        table(spark, events_df.schema, [("hot", 2**62), ("rare", 0), ("rare", 10**4)])
    )
    groups = (
        Timelines.measure(events_df, ["key"], "seq")
        .with_slice(events_df)
        .groupBy("key", "_slice")
        .count()
        .collect()
    )
    assert max(count for *_, count in groups) < 2000 / 16
    assert [tuple(group) for group in groups if group["key"] == "rare"] == [
        ("rare", None, 2)
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_carry_across_slices(spark, backwards):
    events = make_skewed_events(300, seed=2)
    df = table(spark, "key string, seq bigint, value bigint", events)
    value_col = F.col("value")
    timelines = Timelines.measure(df, ["key"], "seq")
    assert timelines.hot
    result = timelines.with_running(
        df, backwards=backwards, low=(F.min, value_col), total=(F.sum, value_col)
    )

    def compute_expected_row(key, seq):
        values = [
            v
            for k, s, v in events
            if k == key and v is not None and (s > seq if backwards else s < seq)
        ]
        return seq, min(values, default=None), sum(values) if values else None

    assert_same_rows(
        result.select("seq", "low", "total"),
        [compute_expected_row(key, seq) for key, seq, _ in events],
    )


def test_asof_join_matches_latest_record_at_or_before_timestamp(spark):
    rows = [(key, seq // 50, seq) for key, seq, _ in make_skewed_events(300, seed=3)]
    history = [
        (key, seq // 50, seq)
        for key, seq, _ in make_skewed_events(12, seed=4)
        if key is not None
    ]
    history += [("hot", None, 1), ("hot", None, 2), ("hot", 30, 7), ("hot", 30, 8)]
    events_df = table(spark, "key string, at bigint, id bigint", rows)
    history_df = table(spark, "key string, at bigint, found bigint", history)
    result = Timelines.measure(events_df, ["key"], "at").asof_join(
        events_df, history_df, "found"
    )

    def find_expected_match(key, as_of):
        candidates = [
            (t is not None, t or 0, v)
            for k, t, v in history
            if k == key and (t is None or t <= as_of)
        ]
        return max(candidates)[2] if candidates else None

    assert_same_rows(
        result,
        [
            (key, as_of, row_id, find_expected_match(key, as_of))
            for key, as_of, row_id in rows
        ],
    )


def test_row_numbers_are_consecutive_and_ordered(spark):
    events = make_skewed_events(500, seed=5)
    result = with_row_number(
        table(spark, "key string, seq bigint, value bigint", events),
        "id",
        "seq",
        after=2**40,
    )
    assert_same_rows(
        result.select("id", "seq"),
        enumerate(sorted(seq for _, seq, _ in events), start=2**40 + 1),
    )


def test_row_number_handles_empty_input(spark):
    assert with_row_number(table(spark, "seq bigint", []), "id", "seq").collect() == []


def test_rank_orders_by_code_point_and_gives_ties_equal_rank(spark):
    names = ["b", None, "a", "b", "B", "", None, "￿", "😀", "é", "b", " a"]
    result = with_rank(
        table(spark, "name string", zip(names)), "rank", "name", F.asc_nulls_last
    )
    non_null = [name for name in names if name is not None]
    assert_same_rows(
        result,
        [
            (name, 1 + sum(name is None or other < name for other in non_null))
            for name in names
        ],
    )


@pytest.mark.parametrize("direction", [F.asc_nulls_last, F.desc_nulls_first])
def test_rank_sorts_output_and_handles_ties_across_partitions(
    spark, spread_out, direction
):
    values = random.Random(7).choices(
        [None, 0, 5, 30, *range(30)], weights=[20, 15, 40, 15, *[1] * 30], k=600
    )
    sign = 1 if direction is F.asc_nulls_last else -1
    sort_keys = [sign * (99 if value is None else value) for value in values]
    expected = sorted(
        (1 + sum(other < sort_key for other in sort_keys), n)
        for n, sort_key in enumerate(sort_keys)
    )
    result = with_rank(
        table(spark, "id int, value int", enumerate(values)),
        "rank",
        "value",
        direction,
        "id",
    )
    assert collect_rows(result, "rank", "id") == expected


def test_salted_lookup_matches_left_join(spark):
    events = make_skewed_events(400, seed=6)
    labels = {"hot": "H", "": "empty", "unused": "U"}
    result = salted_lookup(
        table(spark, "key string, seq bigint, value bigint", events),
        table(spark, "key string, label string", labels.items()),
        ["key"],
        spread_by="seq",
    )
    assert_same_rows(result, [(*event, labels.get(event[0])) for event in events])


def test_join_to_aggregate_allows_aqe_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 1) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_per_key(df, df.groupBy("key").count(), ["key"], "left")
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_within_size_limit(spark, monkeypatch):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_LIMIT_BYTES", 100)
    joined_df = df.join(broadcast_if_small(lookup_df), "id")
    assert "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 100


@pytest.mark.parametrize("broadcast_limit", [10**6, 20_000, -1])
def test_id_sets_are_exact_for_boundary_ids_with_or_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "orderloom.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    edge_ids = [
        -(2**63),
        -513,
        -512,
        -65,
        -1,
        0,
        31,
        63,
        64,
        511,
        512,
        2**32,
        2**63 - 1,
    ]
    member_ids = [*edge_ids, *range(10**6, 10**9, 10**6)]
    nearby_ids = [
        n + delta
        for n in edge_ids
        for delta in (-64, -1, 0, 0, 1, 32, 512)
        if -(2**63) <= n + delta < 2**63
    ]
    probe_ids = [None, *nearby_ids]
    stored_df = table(spark, "id bigint", zip([None, *member_ids]))
    df = table(spark, "seq int, id bigint", enumerate(probe_ids))
    result = with_membership(
        df,
        "known",
        "id",
        build_id_bitmap(stored_df, "id"),
        row_id="seq",
        count=len(probe_ids),
    )
    assert_same_rows(
        result, [(seq, n, n in member_ids) for seq, n in enumerate(probe_ids)]
    )
    assert_same_rows(build_id_filter(df, "id")(stored_df), zip(edge_ids))


def test_id_filter_avoids_shuffle_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("orderloom.operators.joins.BROADCAST_LIMIT_BYTES", 50_000)
    filtered_df = build_id_filter(spark.range(0, 100_000, 2), "id")(
        spark.range(200_000)
    )
    assert (
        "hashpartitioning" not in get_physical_plan(filtered_df)
        and filtered_df.count() == 50_000
    )


def test_semi_join_never_matches_null_keys(spark):
    stored_df = table(spark, "key int", zip([1, 2, None, 2]))
    batch_df = table(spark, "key int", zip([2, 2, None, 3]))
    assert collect_rows(semi_join(stored_df, batch_df, ["key"])) == [(2,), (2,)]


def test_unseen_drops_duplicates_and_logged_rows_but_keeps_late_arrivals(spark):
    batch_df = table(spark, "seq bigint", zip([2, 5, 9, 9]))
    log_df = table(spark, "seq bigint", zip([1, 5, 7]))
    assert_same_rows(unseen(batch_df, log_df, "seq"), [(2,), (9,)])


def test_unseen_raises_on_null_sequence_number(spark):
    with pytest.raises(Exception, match="a row has no seq"):
        unseen(
            table(spark, "seq bigint", zip([1, None])),
            table(spark, "seq bigint", []),
            "seq",
        ).collect()


def test_upsert_sets_nulls_and_keeps_other_columns(spark):
    target_df = table(
        spark,
        "id int, city string, note string",
        [(1, "Oslo", "keep"), (2, "Bern", None)],
    )
    updates_df = table(spark, "id int, city string", [(1, None), (3, "Riga")])
    assert_same_rows(
        upsert(target_df, updates_df, ["id"]),
        [(1, None, "keep"), (2, "Bern", None), (3, "Riga", None)],
    )


def test_constraints_count_code_points_and_allow_nulls_unless_required(spark):
    rules = [
        constraints.required("name"),
        constraints.max_length("name", 2),
        constraints.fits("price", DecimalType(4, 2)),
        constraints.between("rating", 1, 5),
    ]
    rows = [
        ("😀😀", Decimal("99.994"), 5),
        ("", None, None),
        (None, Decimal("-99.995"), 1),
        ("ab ", Decimal(0), 0),
    ]
    validated_df = table(
        spark, "name string, price decimal(8,3), rating int", rows
    ).select(constraints.satisfies(rules), constraints.violations(rules)["violation"])
    assert collect_rows(validated_df) == [
        (True, []),
        (True, []),
        (False, ["missing", "too_large"]),
        (False, ["too_long", "out_of_range"]),
    ]


def test_defaults_fill_nulls_and_missing_columns(spark):
    df = table(spark, "quantity int", zip([None, 0]))
    filled_df = constraints.with_defaults(
        df, {"quantity": F.lit(1), "is_current": F.lit(True)}
    )
    assert collect_rows(filled_df) == [(1, True), (0, True)]


def test_composite_key_conflicts_prefer_stored_rows_then_lowest_seq(spark):
    stored_df = table(spark, "a int, b int", [(1, 1), (1, 1), (2, None)])
    batch_rows = [
        (9, 1, 2),
        (3, 1, 2),
        (4, 1, 1),
        (5, 2, None),
        (6, 2, None),
        (7, 1, 1),
        (8, 2, 1),
    ]
    batch_df = table(spark, "seq bigint, a int, b int", batch_rows)
    result = constraints.with_key_conflict(
        batch_df, constraints.find_existing_keys(stored_df, batch_df, ["a", "b"])
    )
    assert result.count() == len(batch_rows)
    conflicts_df = result.filter("clash IS NOT NULL").select(
        "seq", "clash", "owner_seq"
    )
    assert_same_rows(
        conflicts_df, [(9, "batch", 3), (4, "stored", None), (7, "stored", None)]
    )


def test_find_orphans_ignores_null_foreign_keys(spark):
    child_df = table(spark, "parent int", zip([1, 2, None]))
    assert collect_rows(
        constraints.find_orphans(child_df, "parent", table(spark, "id int", [(1,)]))
    ) == [(2,)]
